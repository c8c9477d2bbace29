"""Operators that prepare a corpus for training language models. Nothing else in the library depends on them.

Unless documented otherwise, an operator returns its input rows with result columns added:

- null text is treated as an empty string, and invalid UTF-8 is replaced with U+FFFD;
- text is never truncated;
- duplicate rows are preserved, and empty input produces empty output;
- other columns pass through, including nulls, but a result column overwrites one of the same name.
"""
