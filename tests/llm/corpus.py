"""Small synthetic corpora and pure-Python reference implementations of the operators."""

import random
import re
import struct

import xxhash
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from brandtally.runtime import local_table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
# The operators' output and intermediate column names, plus some names that need quoting.
CLASHING_COLUMNS = (
    "row",
    "columns",
    "document",
    "node",
    "cell",
    "count",
    "draw",
    "rank",
    "rate",
    "copies",
    "Score",
    "predicted",
    "rejected",
    "lang_pred",
    "toxic",
    "topic",
    "tokens",
    "ids",
    "size",
    "license",
    "shard",
    "slot",
    "pool",
    "offset",
    "fingerprint",
    "_salt",
    "a.b",
    "odd `name`",
)
SYLLABLES = {
    "en": "th he in er an re on at nd ing ed ly".split(),
    "fr": "é è eau oi ou elle ment ier que aux ç ê".split(),
    "de": "sch ung keit ä ö ü ß ein lich ver ge tz".split(),
}


def generate_text(seed, num_words, lang="en"):
    """Generate random pseudo-words from syllables typical of `lang`."""
    rng = random.Random(seed)
    word_syllables = (
        rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


LONG_TEXT = generate_text("long", 70_000)
EDGE_CASE_ROWS = [
    (1, None, "en", "web"),
    (2, "", "en", "web"),
    (3, " \t\n", None, "web"),
    (4, "12 + 34 = 46", "en", None),
    (5, LONG_TEXT, "en", "books"),
    (6, generate_text(6, 80), "en", "web"),
    (6, generate_text(6, 80), "en", "web"),
    (7, generate_text(6, 80), "en", "books"),
    (-8, generate_text(8, 80, "fr") + " \x00 😀 <|endoftext|>", "fr", "web"),
    (None, generate_text(9, 80, "de"), "de", "web"),
    (None, None, None, None),
]


def table(spark, rows, schema=DOCUMENT_SCHEMA, clashing=False):
    """Build a two-partition DataFrame. `clashing` adds `CLASHING_COLUMNS`, each set to its name."""
    extra_cols = [lit(name).alias(name) for name in CLASHING_COLUMNS if clashing]
    return local_table(spark, rows, schema).coalesce(2).select("*", *extra_cols)


def with_unhashable_columns(rows):
    """Add a map column and a variant column, neither of which Spark can hash or sort by."""
    return rows.selectExpr(
        "*", "map('crawl', 'first') AS meta", "parse_json('[1]') AS notes"
    )


def texts_table(spark, texts):
    return table(spark, enumerate(texts), "doc_id long, text string")


def reference_token_ids(vocabulary, texts):
    """Encode each text directly with the tokenizer and append the EOS token ID."""
    tokenizer = Tokenizer.from_file(vocabulary.path)
    tokenizer.encode_special_tokens = True
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, vocabulary.end_id] for encoding in encodings]


def unpack_ids(packed_ids):
    return list(struct.unpack(f"<{len(packed_ids) // 4}I", packed_ids))


def reference_simhash(text, shingle_size=3):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        words[i : i + shingle_size]
        for i in range(max(1, len(words) - shingle_size + 1))
        if words
    ]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using label propagation."""
    labels = {node: node for node in nodes}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def assert_extras_intact(result_df, replaced=()):
    """Assert that column names are unique and clashing columns not in `replaced` are preserved."""
    column_names = [name.lower() for name in result_df.columns]
    assert len(column_names) == len(set(column_names))
    first_row = result_df.first()
    assert all(
        first_row[name] == name
        for name in CLASHING_COLUMNS
        if name.lower() not in replaced
    )
