"""Small synthetic test corpora: generated prose, low-quality text and edge-case rows."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = {
    "aa": "ka lo mi ne su ta vi ro pe du la no".split(),
    "bb": "sch ung ver keit ä ei ch ge ber zu ö st".split(),
    "cc": "да ни ко ра ле ми то жу па ве сы бо".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t\r\x0b\x0c ",
    "word",
    "Two words",
    "two  WORDS\n",
    "  padded   both\tends \n",
    "É é Ünï ß İ ǅ ﬁ",
    "no\u00a0break\u2003em\u3000wide \u00a0 \u0085 \u2028\nx \x1c \x1f y",
    "漢字かな交じり文 😀👩\u200d👩\u200d👧 e\u0301",
    "nul\x00inside \x00 \x7f\ufffd",
    "<s> </s> <unk> <0x0A> <|endoftext|> a<|endoftext|>b  <|endoftext|>\n\n",
    "▁marks▁▁ and ▁ spaces" + " " * 40 + "x",
    "it's they'll I'm 'quoted' 1234567 3.14 #*$%&|<> ==== ....",
    "same line\nsame line\n \n \nsame line\r\nsame line",
    "12345 67890 !!!",
    "a" * 900,
    "ab " * 400,
]


def prose(seed: int, n_words: int = 80, lang: str = "aa") -> str:
    """Generate sentences of synthetic words, with a realistic proportion of short words."""
    rng = random.Random(f"{lang}{seed}")
    syllables = SYLLABLES[lang]
    sentences = []
    while n_words > 0:
        sentence_length = min(n_words, rng.randint(5, 16))
        syllable_counts = rng.choices((1, 1, 3, 4, 4), k=sentence_length)
        words = ["".join(rng.choices(syllables, k=count)) for count in syllable_counts]
        sentences.append(" ".join(words).capitalize() + rng.choice((". ", ". ", ".\n")))
        n_words -= sentence_length
    return "".join(sentences).strip()


def junk(seed: int) -> str:
    """Generate low-quality text: symbol spam, all caps or a keyword list."""
    words = prose(-seed - 1).split()
    variants = [
        " ".join(f"{word}$$$" for word in words),
        " ".join(f"{word.upper()}!!" for word in words),
        " | ".join(word for word in words if len(word) > 4),
    ]
    return variants[seed % len(variants)]


def perturb_text(text: str, n_edits: int, seed: int) -> str:
    """Apply `n_edits` random word replacements, deletions or duplications."""
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [[f"x{rng.randrange(5)}"], [], [words[index]] * 2]
        )
    return " ".join(words)


def table(
    spark: SparkSession, rows: Iterable[dict], schema: pa.Schema = SCHEMA
) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), schema)).coalesce(3)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of documents with sequential IDs starting at 0."""
    return table(
        spark, ({"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts))
    )


def edge_case_rows() -> list[dict]:
    """Return document rows that exercise edge cases.

    Covers nulls in every column, duplicate rows and IDs, extreme IDs, and unusual or long texts.
    """
    texts = [*EDGE_CASE_TEXTS, *map(prose, range(12)), prose(0), prose(99, 30_000)]
    rows = [
        {
            "doc_id": i,
            "text": text,
            "lang": ("aa", None)[i % 2],
            "source": ("s", "", None)[i % 3],
        }
        for i, text in enumerate(texts)
    ]
    duplicate = {
        "doc_id": 500,
        "text": prose(500),
        "lang": "aa",
        "source": "s",
        "n_chars": 1,
    }
    id_cases = [(501, 1), (501, 2), (None, 3), (None, 4), (-(2**63), 5), (2**63 - 1, 6)]
    return [
        *rows,
        duplicate,
        duplicate,
        {},
        *({"doc_id": i, "text": prose(500 + n)} for i, n in id_cases),
    ]


def collect_by_id(df: DataFrame, id_col: str = "doc_id") -> dict:
    return {row[id_col]: row for row in df.collect()}
