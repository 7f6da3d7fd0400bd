"""Test database dump import and export with handwritten and library-generated dumps."""

from pathlib import Path

import pytest

from oddsmill.plans.takeover import (
    DUMP_QUARANTINE,
    DUMPED_TABLES,
    get_dump_columns,
    export_database_dump,
    import_database_dump,
)
from oddsmill.plans.wallets import load_trades
from oddsmill.sources.dumps import read_dump
from oddsmill.sources.stored import TableReader
from oddsmill.sources.tables import PRICES
from oddsmill.sources.warehouse import MissingTableError
from tests import building as make
from tests.building import at, read_published_table
from tests.comparing import rows

# Synthetic strings that exercise CSV parsing edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    '"',
    '""',
    'a "b", c',
    "\\",
    '\\"',
    "NULL",
    "t",
    "{}",
    "#x",
    "﻿é📉",
]
EDGE_CASE_TEXTS += [
    "\n",
    "\r",
    "a\r\nb\n\n",
    "\t pad ",
    "zero\x00byte",
    '\x00"',
    "x" * 20_000,
]


def test_read_dump_parses_native_database_formats(spark, tmp_path):
    columns = {
        "id": "INT",
        "text": "STRING",
        "flag": "BOOLEAN",
        "ids": "ARRAY<STRING>",
        "at": "TIMESTAMP",
    }
    lines = [
        "id,text,flag,ids,at",
        '1,,t,"{1,NULL,""NULL"",""a\\""b, c""}",2025-01-01 00:00:00.25',
        '2,"",f,{},2025-01-01 02:00:00+02',
        # The remaining records are intentionally invalid.
        "3,x,yes,,",
        "4,x,,{a,",
        "5,x,,,soon",
        "6,x",
        "7,x,,,,more",
    ]
    (tmp_path / "dump.csv").write_text("\n".join(lines) + "\n")
    parsed_rows = rows(read_dump(spark, columns, str(tmp_path)), *columns, "reason")
    assert parsed_rows[:2] == [
        (1, None, True, ["1", None, "NULL", 'a"b, c'], at(seconds=0.25), None),
        (2, "", False, [], at(), None),
    ]
    assert [row[-1] for row in parsed_rows[2:]] == [
        "bad_flag",
        "bad_ids",
        "bad_at",
        "malformed",
        "malformed",
    ]


def test_dump_round_trip_preserves_values_and_supports_incremental_loads(
    spark, folder, output_dir, tmp_path
):
    amounts = [0.1 + 0.2, -1e-300, 1.7976931348623157e308]
    folder.write(
        stored_markets=[
            make.market(
                f"m{n}",
                question=text,
                clob_token_ids=EDGE_CASE_TEXTS[:n],
                volume_num=amounts[n % 3],
                closed=n > 3,
            )
            for n, text in enumerate(EDGE_CASE_TEXTS)
        ],
        stored_events=[make.event("1", last_offset=7)],
        stored_comments=[
            make.comment(
                "c",
                reactions=[
                    {"reaction_id": f"{n}", "user_address": text}
                    for n, text in enumerate(EDGE_CASE_TEXTS)
                ],
            )
        ],
        stored_prices=[make.price(99, at(seconds=0.001), 0.5)],
        stored_profiles=[make.profile("ann", "w")],
        stored_trades=[make.trade("h1", ts=at(hours=5))],
        wallet_feed=[
            make.trade_line(seq, "w", hour) for seq, hour in ((1, 9), (2, 6), (3, 4))
        ],
    )
    dump_dir = str(tmp_path / "dump")
    assert ("markets", len(EDGE_CASE_TEXTS)) in rows(
        export_database_dump(spark, folder.path, dump_dir)
    )
    import_database_dump(spark, dump_dir, output_dir)
    Path(dump_dir, "prices", "more.csv").write_text(
        "outcome_id,ts,price\n1,2025-01-01,n/a\n,2025-01-01,1\n"
    )
    assert ("prices", 3, 1, 2) in rows(
        import_database_dump(spark, dump_dir, output_dir)
    )

    source_snapshot = TableReader(spark, folder.path).snapshot
    for table in DUMPED_TABLES:
        columns = get_dump_columns(table)
        assert rows(read_published_table(spark, output_dir, table), *columns) == rows(
            source_snapshot.read(table), *columns
        )
    assert rows(
        read_published_table(spark, output_dir, DUMP_QUARANTINE), "table_name", "reason"
    ) == [
        (PRICES.name, "bad_price"),
        (PRICES.name, "missing_key"),
    ]
    trades_df = load_trades(spark, folder.path, output_dir)
    assert rows(trades_df, "transaction_hash", "is_new") == [
        ("h1", False),
        ("h2", True),
    ]
    with pytest.raises(ValueError, match="holds loaded rows"):
        import_database_dump(spark, dump_dir, output_dir)


def test_dump_with_missing_tables_imports_nothing(spark, tmp_path, output_dir):
    with pytest.raises(MissingTableError, match="markets"):
        import_database_dump(spark, str(tmp_path), output_dir)
    assert not Path(output_dir).exists()
