"""Check that merging patches as maps matches applying each record sequentially."""

import json
import random

from pyspark.sql import functions as F

from oddsmill.sources.patches import parse_patch, apply_patches
from oddsmill.sources.payloads import fields
from tests.building import create_df
from tests.comparing import rows

FIELDS = (
    fields("STRING", "label note")
    + fields("DOUBLE", "bestBid")
    + fields("BOOLEAN", "isOpen")
)


def test_merged_patches_match_sequential_updates(spark, like_a_cluster):
    rng = random.Random(1)
    values = {
        "label": [None, "", "null", "é\n"],
        "note": [None, "x"],
        "bestBid": [None, 0.1 + 0.2, 1e-300, 7],
        "isOpen": [None, True, False],
        "undeclared": [{"label": "inner"}],
    }
    updates = [
        (
            rng.choice([0, rng.randrange(40)]),
            seq,
            {
                key: rng.choice(options)
                for key, options in values.items()
                if rng.random() < 0.5
            },
        )
        for seq in range(120)
    ]
    stored = [(key, "stored", "stored", 0.5, True) for key in range(0, 60, 3)]
    expected = {key: dict(zip(values, row)) for key, *row in stored}
    for key, _, payload in updates:
        row = expected.setdefault(key, dict(zip(values, [None, None, None, False])))
        row |= {"note": None} | {
            name: payload[name] for name in payload.keys() & row.keys()
        }

    lines = create_df(
        spark,
        "id INT, seq INT, payload STRING",
        [(*key_and_seq, json.dumps(patch)) for *key_and_seq, patch in updates[::-1]],
    )
    records = lines.withColumn(
        "patch", parse_patch(F.col("payload"), FIELDS, always=["note"])
    )
    table = create_df(
        spark,
        "id INT, label STRING, note STRING, best_bid DOUBLE, is_open BOOLEAN",
        stored,
    )
    result = apply_patches(table, records, "id", FIELDS, {"is_open": "false"}, {}).drop(
        "is_void"
    )
    assert rows(result) == [(key, *expected[key].values()) for key in sorted(expected)]
