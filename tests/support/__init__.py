"""Test helpers: sample tables, pure Python reference implementations and assertions."""
