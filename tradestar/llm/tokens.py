"""Token ids of whole texts, for operators that take the tokens as given.

The tiktoken library encodes by the ranks of a tokenizer file.  It gives the same ids as
:mod:`tradestar.llm.bpe` where tokens are numbered in the order of their merges, and is faster.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

import numpy as np
import tiktoken

from tradestar.llm.bpe import WORDS, codec


@functools.lru_cache(maxsize=1)
def encoder(spec: str) -> Callable[[str | None], np.ndarray]:
    """A function from a text to its ids (32 bits), one for each worker process; NULL counts as empty."""
    own = codec(spec)
    special = {token: int(np.frombuffer(i, "<u4")[0]) for token, i in own.special.items()}
    in_order = bool((np.diff(own.merged) > 0).all())
    library = tiktoken.Encoding("corpus", pat_str=WORDS.pattern.replace(r"\p{White_Space}", r"\s").replace(r"\P{White_Space}", r"\S"),
                                mergeable_ranks={b: i for i, b in own.bytes_of.items() if i not in special.values()}, special_tokens=special) if in_order else None

    def encode(text: str | None) -> np.ndarray:
        if library:
            try:
                return library.encode_to_numpy(text or "", allowed_special="all")
            except ValueError:  # the library gives up on very long runs of white space
                pass
        return np.frombuffer(own.encode([text or ""])[0], dtype="<u4")

    return encode
