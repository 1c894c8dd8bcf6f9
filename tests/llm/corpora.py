"""Helpers for building small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import create_map, lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "row row_key node root size count label score spans rank copy shard words lot ids fingerprint "
    "component_id bucket layout site digest cell a.b"
).split()


def generate_text(
    seed, num_words=120, syllables="ka lo mi ne su ta ri po ve da".split()
):
    """Generate synthetic text in which every third word is a stop word."""
    rng = random.Random(seed)
    return " ".join(
        (
            rng.choice(["the", "of", "and", "in"])
            if position % 3 == 0
            else "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        )
        for position in range(num_words)
    )


def replace_random_words(text, seed, num_replacements=1):
    """Return the text with randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for _ in range(num_replacements):
        words[rng.randrange(len(words))] = f"x{rng.randrange(999)}"
    return " ".join(words)


def make_edge_case_documents():
    """Return rows covering nulls, empty and very long texts, ties, duplicates and extreme ids."""
    return [
        (1, generate_text(1), "en", "a"),
        (1, generate_text(1), "en", "a"),
        (1, generate_text(2), "en", "a"),
        (2, generate_text(1), "en", "b"),
        (3, None, "en", "b"),
        (4, "", None, "b"),
        (5, " \t\n ", "en", None),
        (6, "one", "en", None),
        (7, "12 345 !!", "en", ""),
        (8, "Ünï çödé 漢字 😀\N{NO-BREAK SPACE}x\0y  <|endoftext|>\n\n", "de", "É"),
        (None, generate_text(3), "en", "a"),
        (None, None, None, None),
        (-(2**63), generate_text(4), "en", "z"),
        (2**63 - 1, generate_text(5, 60_000) + " " + "a" * 50_000, "en", "z"),
    ]


def table(spark, rows, schema=DOCUMENT_SCHEMA, partitions=3):
    """Create a DataFrame from tuples, filling missing columns with nulls."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).repartition(
        partitions
    )


def with_conflicting_columns(df):
    """Add map columns, which cannot be compared or hashed, under the conflicting column names."""
    map_col = create_map(lit("key"), lit(1))
    return df.select(
        "*",
        *(map_col.alias(n) for n in CONFLICTING_COLUMN_NAMES if n not in df.columns),
    )


def read_rows(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def to_sorted_tuples(rows):
    """Return the rows of a DataFrame or list as tuples in a deterministic order."""
    return sorted(
        map(tuple, rows if isinstance(rows, list) else rows.collect()), key=repr
    )


def brute_force_components(ids, are_connected):
    """Return the smallest non-null id in each node's connected component, by brute force."""
    components = [{node} for node in range(len(ids))]
    for a in range(len(ids)):
        for b in range(a):
            if components[a] is not components[b] and are_connected(a, b):
                merged = components[a] | components[b]
                for node in merged:
                    components[node] = merged
    return [
        min({ids[node] for node in component} - {None}, default=None)
        for component in components
    ]
