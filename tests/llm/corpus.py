"""Small test corpora covering edge cases. All texts are synthetic."""

from __future__ import annotations

import functools
import re
from collections.abc import Iterable
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from ledeline.llm.encoding import resolve_tokenizer_path

DOCUMENT = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()})

# Extra columns whose names collide with the operators' output and intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = "n_tokens start ids score statistics tree key class row runs cut size target draw first tie a.b".split()

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        " \t\r\n\x0b\x0c",
        "a",
        "one two",
        "\n\nblank lines\n\n\n",
        "nul\x00in a word\x00",
    ),
    *(
        "It's 3.14, isn't it?  DON'T  !",
        "Straße İZMİR ΟΔΟΣ é é ×. ÷, Ž. 雲 🌋",
        "a  b \nc　 \x85 \x1c d",
    ),
    *(
        "end<|endoftext|> \n <|endoftext|><|startoftext|> <|ENDOFTEXT|>",
        "aaaaaaa" * 300,
        "ha " * 500,
    ),
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(rng: Random, n_words: int) -> str:
    """Generate synthetic sentences with a few common words and many rare ones."""
    syllables = "an ble ch de er ing lö mi on ré st th".split()

    def random_word() -> str:
        word = "".join(rng.choices(syllables, k=rng.choice([1, 1, 2, 3, 4])))
        return word + rng.choices([" ", ", ", ". ", ".\n"], [40, 2, 2, 1])[0]

    return "".join(random_word() for _ in range(n_words)).strip()


def edge_case_rows(long_text_words: int = 30_000) -> list[tuple]:
    """Return rows with edge-case texts, a very long text, null and extreme IDs, a duplicate ID and a duplicate row."""
    rng = Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(rng, long_text_words),
        *(random_text(rng, rng.randint(5, 400)) for _ in range(25)),
    ]
    rows = [
        (3 * n - 20, text, rng.choice(["b", "B", "é", "", None]))
        for n, text in enumerate(texts)
    ]
    rows += [
        rows[-1],
        (rows[-2][0], random_text(rng, 40), "b"),
        (None, texts[-3], "b"),
        (None, random_text(rng, 30), None),
    ]
    rows += [(2**63 - 1, texts[-4], "b"), (-(2**63), "first of all", "b")]
    rng.shuffle(rows)
    return rows


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 2
) -> DataFrame:
    """Build a DataFrame from (doc_id, text, source) rows and add all ``CONFLICTING_COLUMNS``."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT.names, row)) for row in rows], DOCUMENT
    )
    return (
        spark.createDataFrame(table)
        .repartition(partitions)
        .withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})
    )


@functools.cache
def _load_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def reference_token_ids(name: str, text: str | None) -> list[int]:
    """Return the token IDs produced by the ``tokenizers`` library for the full text."""
    return _load_tokenizer(name).encode(text or "", add_special_tokens=False).ids


def unpack_ids(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()
