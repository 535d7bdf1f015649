"""Word n-gram extraction, with words delimited by ASCII whitespace."""

from collections.abc import Iterator

import numpy as np


class Words:
    """The whitespace-delimited words of a UTF-8 text."""

    def __init__(self, text: bytes):
        self._line = b" ".join([b"", *text.split(), b""])
        self._spaces = np.flatnonzero(np.frombuffer(self._line, np.uint8) == ord(" "))

    def __len__(self) -> int:
        return len(self._spaces) - 1

    def windows(self, starts: np.ndarray, length: int) -> Iterator[bytes]:
        """Yield the window of ``length`` words at each of ``starts``, joined by single spaces."""
        start_offsets = self._spaces[starts] + 1
        end_offsets = self._spaces[starts + length]
        line = self._line
        return (
            line[start:end]
            for start, end in zip(start_offsets.tolist(), end_offsets.tolist())
        )
