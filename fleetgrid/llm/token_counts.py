"""Token counts of the sections of a text, from one encoding of the whole.

Sections encoded on their own would give other tokens at their edges. Here each
text is encoded once, every token's span of the text is known from the bytes it
stands for, and the spans are joined with those of the sections. A token that
crosses a border counts for the section that holds its first byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgrid.llm import wordhash as wh


def count_section_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Tokens of every line of every document.

    A section is a line with its line break, so sections cover the text and
    every token belongs to exactly one. One row per section: ``doc_id, section``
    (from 0), ``start, length`` (bytes in UTF-8), ``n_tokens`` and ``n_crossing``
    (of these, tokens that end in a later section). Null and empty texts have
    one empty section. Further columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from fleetgrid.llm.encoding import TextEncoder
        encoder = TextEncoder(tokenizer_file, spell_special=True)
        sizes = encoder.sizes
        for batch in wh.text_blocks(batches):
            raw, offsets = wh.text_bytes(batch.column("text"))
            breaks = np.flatnonzero(raw == 0x0A) + 1
            breaks = breaks[~np.isin(breaks, offsets)]
            doc = np.concatenate([np.arange(batch.num_rows), np.searchsorted(offsets, breaks, side="right") - 1])
            starts = np.concatenate([offsets[:-1], breaks])
            order = np.lexsort((starts, doc))
            doc, starts = doc[order], starts[order]
            ends = np.append(starts[1:], len(raw))
            ids, _ = encoder.encode(batch.column("text"))
            token_ends = np.cumsum(sizes[ids])
            # An empty text's section starts where the next one does and owns nothing.
            owner = np.searchsorted(starts, token_ends - sizes[ids], side="right") - 1
            crossing = token_ends > ends[owner]
            first = np.searchsorted(doc, doc)
            columns = [batch.column("doc_id").take(pa.array(doc)), np.arange(len(doc)) - first, starts - offsets[doc],
                       ends - starts, np.bincount(owner, minlength=len(doc)),
                       np.bincount(owner[crossing], minlength=len(doc))]
            yield pa.record_batch([c if isinstance(c, pa.Array) else pa.array(c.astype(np.int64)) for c in columns],
                                  names=["doc_id", "section", "start", "length", "n_tokens", "n_crossing"])

    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .mapInArrow(count, f"doc_id {kind}, section long, start long, length long, n_tokens long, n_crossing long"))
