"""A minimal ONNX encoder (a single embedding lookup), serialized directly as protobuf bytes."""

import numpy as np

_FLOAT, _INT64 = 1, 7
_INPUT_NAMES = (b"input_ids", b"attention_mask", b"token_type_ids")


def write_embedding_model(model_dir, tokens, embeddings, summed=False):
    """Write a model directory whose graph maps each token to its row of `embeddings`.

    If `summed` is true, the graph sums those rows per text instead, mimicking classifier logits.
    """
    embedding_matrix = np.array(embeddings, np.float32)
    dims = [(1, size) for size in embedding_matrix.shape]
    embedding_tensor = _fields(
        *dims, (2, _FLOAT), (8, b"table"), (9, embedding_matrix.tobytes())
    )
    gather_node = _fields(
        (1, b"table"), (1, b"input_ids"), (2, b"states"), (4, b"Gather")
    )
    keepdims_attr = _fields((1, b"keepdims"), (3, 0), (20, 2))
    reduce_sum_node = _fields(
        (1, b"states"),
        (1, b"axis"),
        (2, b"logits"),
        (4, b"ReduceSum"),
        (5, keepdims_attr),
    )
    axis_tensor = _fields((1, 1), (2, _INT64), (7, 1), (8, b"axis"))
    graph = _fields(
        (1, gather_node),
        *([(1, reduce_sum_node), (5, axis_tensor)] if summed else []),
        (2, b"embedding"),
        (5, embedding_tensor),
        *((11, _encode_value_info(name, _INT64)) for name in _INPUT_NAMES),
        (12, _encode_value_info(b"logits" if summed else b"states", _FLOAT)),
    )
    model_dir.mkdir()
    (model_dir / "model.onnx").write_bytes(
        _fields((1, 8), (7, graph), (8, _fields((2, 17))))
    )
    (model_dir / "vocab.txt").write_text("".join(f"{token}\n" for token in tokens))
    return str(model_dir)


def _encode_value_info(name, element_type):
    return _fields((1, name), (2, _fields((1, _fields((1, element_type))))))


def _fields(*fields):
    return b"".join(
        (
            _encode_varint(field_number * 8) + _encode_varint(value)
            if isinstance(value, int)
            else _encode_varint(field_number * 8 + 2)
            + _encode_varint(len(value))
            + value
        )
        for field_number, value in fields
    )


def _encode_varint(value):
    high_bits, low_bits = divmod(value, 128)
    return (
        bytes([low_bits + 128]) + _encode_varint(high_bits)
        if high_bits
        else bytes([low_bits])
    )
