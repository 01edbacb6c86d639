"""DataFrame transformations. They write no output, and the row-wise ones also support streaming."""
