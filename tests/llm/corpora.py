"""Small test corpora. All texts are synthetic."""

import hashlib
import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = {
    "north": "bra ske vin dro plu sten kor".split(),
    "south": "ma li ño sa mú ya ze".split(),
    "east": "ди на ко ру ше мо".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two Words",
    "  padded\twords\r\nin\n\nlines \n",
    "12 345 - 6.7 !",
    "no\xa0break\x1cand\x85other spaces",
    "ÉCOLE école İstanbul ΟΔΟΣ 漢字 😀 \x00",
    "a " * 300,
    "x" * 5000,
]


def generate_text(seed, n_words=60, language="north", line_words=12):
    """Generate deterministic multiline text from synthetic words."""
    rng = random.Random(f"{seed} {language}")
    words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    lines = (" ".join(words[i : i + line_words]) for i in range(0, n_words, line_words))
    return "\n".join(f"{line.capitalize()}." for line in lines)


def make_documents(spark, rows):
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    padded = [(*row, None, None)[:4] for row in rows]
    records = [
        dict(zip(DOCUMENT_SCHEMA.names, (*row, row[1] and len(row[1]) or 0)))
        for row in padded
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, DOCUMENT_SCHEMA))


def read_rows_by_key(data_dir, table_name="documents"):
    """Read a Parquet table into a dict of rows keyed by the first column."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table.to_pylist()))


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()
