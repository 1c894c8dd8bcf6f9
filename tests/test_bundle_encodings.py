"""Test per-column encoding selection and round-trip serialization of bundles."""

import numpy as np
import pyarrow as pa

from starloom.operators import bundles


def test_ascending_and_low_cardinality_integers_compress_and_round_trip():
    rng, num_rows = np.random.default_rng(0), 20_000
    table = pa.table(
        {
            "ascending": np.cumsum(
                rng.integers(2**40, 2**40 + 2, num_rows) + 1_234_567_891
            ),
            "repeated": rng.choice(rng.integers(-(2**63), 2**63 - 1, 16), num_rows),
            bundles.BUCKET_COLUMN: np.zeros(num_rows, "int32"),
        }
    )
    (packed_batch,) = bundles._pack_bundles(iter(table.to_batches()), table.schema)
    assert bundles._deserialize_bundle(packed_batch["bundle"][0]).equals(table)
    assert packed_batch.nbytes < num_rows


def test_int64_extremes_and_nulls_round_trip_with_every_encoding():
    table = pa.table(
        {"id": [-(2**63), 2**63 - 1, None, 0], "none": pa.nulls(4, pa.int64())}
    )
    for encoding in bundles._candidate_encodings(pa.int64()):
        bundle = bundles._serialize_bundle(
            table, dict.fromkeys(table.column_names, encoding)
        )
        assert bundles._deserialize_bundle(pa.scalar(bundle)).equals(table)
