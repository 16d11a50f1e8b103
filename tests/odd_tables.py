"""Small test tables made up mostly of edge cases. All values and all corruption are synthetic."""

import gzip
import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.plain import make_file_rows, make_bundle

TEXTS = [
    None,
    "",
    " ",
    "\n",
    "NULL",
    "plain",
    "  padded\t",
    "a|b",
    "a||b",
    "a,b",
    "a\tb",
    "tab\t",
    "line\n",
    "\nline",
    'say "hi"',
    '"',
    '"lead',
    "back\\slash",
    'mixed\\"up\\',
    "cr\rlf\r\nend",
    "two\n\n17|4|lines",
    "#hash",
    " #hash",
    "\xa0kept\xa0",
    "é日本🧾",
    "🧾 first",
    "\x01edge\x1f",
    "nul\0inside",
    "\u2028next\x85",
    'long "text"|\n' * 4000,
]
UNITS = [
    "sales",
    "sales",
    "analytics",
    "de",
    "ds",
    "retail",
    None,
    "",
    "Sales",
    " de",
    "ds/lab",
    "ds\n",
    "x' OR '1'='1",
]
DAYS = [
    "20231010",
    "20231011",
    "20231024",
    "20231030",
    "20231031",
    "20231101",
    "20231107",
    "20231110",
    "20231111",
    "20231112",
    "20231113",
    "20231131",
    "00000000",
    "2023-11-10",
    "20231110\n",
    " 20231110",
    "",
    None,
]
AMOUNTS = [
    None,
    *map(
        Decimal,
        [
            "0",
            "-7.50",
            "0.05",
            "1000",
            "1000.50",
            "10000.01",
            "5000000",
            "-99999999.99",
        ],
    ),
]
PROBABILITIES = [
    None,
    *map(Decimal, ["0", "0.000001", "0.001", "0.01", "0.099999", "0.5", "1", "-0.1"]),
]

# Covers the repeated hour when DST ends in New York, a deadline, run times, and a pre-epoch timestamp.
UTC_TIMESTAMPS = [
    datetime(*parts, tzinfo=timezone.utc)
    for parts in [
        (2023, 11, 5, 5, 30),
        (2023, 11, 5, 6, 30),
        (2023, 11, 11, 4, 43),
        (2023, 11, 11, 4, 43, 0, 1),
        (2023, 11, 10, 10),
        (2023, 11, 10, 16),
        (2023, 11, 10, 23, 59, 59, 999999),
        (2023, 11, 1, 12),
        (2023, 10, 15, 1),
        (2023, 11, 14, 4, 43),
        (2023, 11, 20, 0),
        (1969, 12, 31, 23, 59, 59, 500000),
        (2023, 4, 1, 14, 45),
        (2023, 4, 1, 15, 15),
    ]
]

# The first two fall in the DST gaps of the test session's time zone and New York, respectively.
NAIVE_TIMESTAMPS = [
    datetime(2023, 10, 1, 2, 15),
    datetime(2023, 3, 12, 2, 30, 3, 450900),
    datetime(1960, 1, 1, 0, 0, 0, 999999),
    None,
]

INSTANT = pa.timestamp("us", "UTC")
MONEY = pa.decimal128(18, 2)
VALID_RECORD = "7|1|card|USD|-7.50|0.000100|true|2024-02-29|{}|2023-10-01 02:15:00|2023-04-01 15:15:00|{}|de|20230918"
POSITIONS = b'exposure_id|amount|note|day_rk\n1|1.00|a|20230919\n2|2.00|"x|""y""\nz"|20230919\n1|3.00||20230919\n'
POSITIONS_DDL = b"exposure_id|bigint\namount|decimal(18,2)\nnote|string\nday_rk|string"


def write(output_dir: Path, empty: bool = False) -> str:
    """Write all tables to a directory as Parquet. With ``empty``, write the schemas but no rows."""
    builders = (
        exposures,
        obligors,
        collateral,
        fx_rates,
        feed_specs,
        feed_slices,
        slice_rules,
        staged_files,
    )
    for builder in (*builders, bundle_files, restored_files, documents, labels, pages):
        table = builder(random.Random(builder.__name__))
        pq.write_table(
            table.slice(0, 0) if empty else table,
            output_dir / f"{builder.__name__}.parquet",
        )
    return str(output_dir)


def exposures(chance: random.Random) -> pa.Table:
    table = _make_random_table(
        chance,
        1500,
        exposure_id=([*range(-2, 60), *[9] * 30, 10**12], pa.int64()),
        obligor_id=([None, *range(24), *[3] * 12], pa.int64()),
        product=(
            [
                "term_loan",
                "revolver",
                "mortgage",
                "Mortgage",
                "a,b",
                " card ",
                "",
                None,
            ],
            pa.string(),
        ),
        currency=(["USD", "EUR", "CHF", "usd", " USD", "", None], pa.string()),
        amount=(AMOUNTS, MONEY),
        default_prob=(PROBABILITIES, pa.decimal128(7, 6)),
        defaulted=([None, True, *[False] * 90], pa.bool_()),
        maturity_dt=(
            [
                None,
                date(2023, 11, 13),
                date(2023, 11, 14),
                date(2024, 11, 14),
                date.max,
            ],
            pa.date32(),
        ),
        note=(TEXTS, pa.string()),
        booked_ts=(NAIVE_TIMESTAMPS, pa.timestamp("us")),
        updated_ts=([None, *UTC_TIMESTAMPS], INSTANT),
        loaded_ts=(UTC_TIMESTAMPS, INSTANT),
        dep=(UNITS, pa.string()),
        day_rk=(DAYS, pa.string()),
    )
    return pa.concat_tables([table, table.slice(0, 200), *[table.slice(5, 1)] * 150])


def obligors(chance: random.Random) -> pa.Table:
    """Build a hierarchy: a chain, a cycle entered from a smaller id, a 2-cycle, a self-loop and a missing parent."""
    parents = {
        0: 9,
        1: None,
        2: 1,
        3: 2,
        4: 3,
        5: 5,
        6: 5,
        7: 8,
        8: 9,
        9: 7,
        10: 0,
        11: 99,
        12: 11,
        13: 14,
        14: 13,
    }
    table = _make_random_table(
        chance,
        len(parents),
        obligor_name=(TEXTS, pa.string()),
        country=(["DE", "NA", "US", "de", "", "USA", "DE\n", None], pa.string()),
        sector=(["trade", None], pa.string()),
        rating=(["AA", " B ", "", None], pa.string()),
        credit_limit=(AMOUNTS, MONEY),
        onboarded_dt=([None, date(2020, 2, 29)], pa.date32()),
    )
    return table.add_column(0, "obligor_id", [list(parents)]).add_column(
        1, "parent_id", [list(parents.values())]
    )


def collateral(chance: random.Random) -> pa.Table:
    floats = [
        None,
        0.0,
        0.001,
        0.00025,
        -1250.5,
        9999999.99,
        1e7,
        2e23,
        0.1 + 0.2,
        float("nan"),
        float("-inf"),
    ]
    valuation = {"valued_dt": date(2023, 8, 31), "amount": Decimal("5.00")}
    terms = [
        None,
        "",
        "null",
        '{"lien_ra',
        '{"lien_rank": 1, "review_months": 6',
        '{"lien_rank": null, "insurer": {}}',
        '{\n"lien_rank": 2,\n"review_months": 6, "insurer": {"name": " A \\"Re\\" \\u00e9|"}}',
        '{"lien_rank": 1} and more',
        "{'lien_rank': 1}",
    ]
    table = _make_random_table(
        chance,
        80,
        exposure_id=([None, 9, 9, 1, 2, 777], pa.int64()),
        kind=(["cash", None], pa.string()),
        haircut=(floats, pa.float64()),
        market_value=(floats, pa.float64()),
        deed_ref=([None, b"", b"A\n", b'|"\xff'], pa.binary()),
        site=(
            [None, {}, {"city": " Up, Town "}],
            pa.struct({"city": pa.string(), "country": pa.string()}),
        ),
        tags=(
            [None, [], [None], ["b", "B", None, "b", "é", 'a"|\\'], ["", "a"]],
            pa.list_(pa.string()),
        ),
        valuations=(
            [
                None,
                [],
                [None],
                [
                    valuation,
                    {},
                    {"valued_dt": date(2022, 1, 1), "amount": Decimal("9.00")},
                ],
            ],
            pa.list_(pa.struct({"valued_dt": pa.date32(), "amount": MONEY})),
        ),
        terms=(terms, pa.string()),
    )
    return table.add_column(0, "collateral_id", [list(range(80))])


def fx_rates(chance: random.Random) -> pa.Table:
    return _make_random_table(
        chance,
        30,
        currency=(["USD", "EUR"], pa.string()),
        rate_dt=(
            [
                date(2023, 10, 11),
                date(2023, 10, 27),
                date(2023, 11, 10),
                date(2023, 11, 11),
            ],
            pa.date32(),
        ),
        usd_rate=(
            [None, Decimal("1.1"), Decimal("0.5"), Decimal("0.006711")],
            pa.decimal128(12, 6),
        ),
        published_ts=(UTC_TIMESTAMPS[:2], INSTANT),
    )


def feed_specs(_: random.Random) -> pa.Table:
    column_names = [
        "feed_name",
        "tmp_location",
        "feed_location",
        "feed_table_db",
        "table_name",
        "delimiter",
    ]
    return _make_string_table(
        column_names,
        (
            "mixed",
            "s-{aws_acct_id}/work//",
            "s-{aws_acct_id}/out/",
            "db",
            "exposures{ENV}",
            ",",
        ),
        ("rates", "work/rates", "out/rates", "db", "fx_rates{ENV}", "||"),
        ("nested", "work/nested", "out/nested", "db", "collateral", "|"),
        ("unknown", "work/unknown", "out/unknown", "db", "nothing", "|"),
        ("blank", "", "out/blank", "db", "obligors", "|"),
        ("nameless", "work/nameless", "out/nameless", "db", None, "|"),
    )


def feed_slices(_: random.Random) -> pa.Table:
    return _make_string_table(
        ["feed_name", "slice_id", "stem", "sql_text"],
        (
            "mixed",
            "a",
            "notes.v2",
            "SELECT note, note, NULL AS spare FROM db.exposures WHERE dep = 'de'; ",
        ),
        ("mixed", "a", "none", "SELECT * FROM db.exposures WHERE false -- on purpose"),
        ("mixed", "b", "twice", "SELECT 1"),
        ("mixed", "c", "twice", None),
        ("mixed", "d", "no_sql", None),
        ("mixed", "e", "command", "DROP TABLE db.fx_rates"),
        (
            "mixed",
            "f",
            "divides",
            "SELECT 1 / (exposure_id - 9) AS share FROM db.exposures",
        ),
        ("mixed", "g", "comma", "SELECT amount AS `a,b` FROM db.exposures"),
        ("orphan", "a", "lost", "SELECT 1"),
    )


def slice_rules(_: random.Random) -> pa.Table:
    return _make_string_table(
        ["stem", "dep", "first_day_rk", "last_day_rk"],
        ("all", None, None, None),
        ("sales=50% off.v2", "sales", None, None),
        ("Padded", " de", None, "20231031"),
        ("007", "", "20231110", None),
        ("november", None, "20231101", "20231130"),
        ("reversed", "ds", "20231113", "20231010"),
        ("star", "*", None, None),
    )


def staged_files(_: random.Random) -> pa.Table:
    def make_record(note: str = "", loaded_ts: str = "2023-09-18 23:05:00") -> str:
        return VALID_RECORD.format(note, loaded_ts) + "\n"

    def make_part_name(task_id: int, write_id: str = "a") -> str:
        return f"part-{task_id:05d}-{write_id * 36}-c000.csv"

    malformed_records = [
        make_record().replace(old, new)
        for old, new in [
            ("-7.50", "-7.5"),
            ("7|1", "7| 1"),
            ("true", "yes"),
            ("02-29", "02-30"),
            ("|de", "|de|more"),
        ]
    ]
    notes = ['"a|""b""\r\nc"', " pad\\", '""', '"' + 'x""\n' * 9000 + '"']
    rows = [
        ("sql1/feed_a_20230919", make_part_name(1), "".join(map(make_record, notes))),
        (
            "sql1/feed_a_20230919",
            make_part_name(0),
            "".join(malformed_records)
            + make_record(loaded_ts="2023-09-18T23:05:00")
            + "\n\n"
            + make_record(),
        ),
        ("sql1/feed_a_20230919", make_part_name(2), ""),
        ("sql1/feed_a_20230919", "_SUCCESS", ""),
        (
            "sql1/feed_a_20230920",
            make_part_name(0),
            make_record("é日本") + make_record()[:-1],
        ),
        ("sql1/feed_a_20230920", make_part_name(1), make_record('"open\n')),
        ("sql1/feed_a_20230920", make_part_name(100000), make_record()),
        ("sql1/feed_a_20230920", make_part_name(99999, "b"), make_record()),
        ("sql1/feed_a_20230920", "Stray.csv", make_record()),
        ("sql1/feed_a_20230920", make_part_name(3) + ".tmp", "ignored"),
        ("sql1", make_part_name(0), make_record()),
        ("sql2/rerun_20230919", make_part_name(0), make_record("first attempt")[:-9]),
        ("sql2/rerun_20230919", make_part_name(0, "b"), make_record("second attempt")),
        ("sql2/rerun_20230919", "_SUCCESS", ""),
        ("sql2/stopped_20230919", make_part_name(0, "b"), make_record("first attempt")),
        ("sql2/stopped_20230919", "_SUCCESS", ""),
        ("sql2/stopped_20230919", make_part_name(0), make_record("second attempt")),
        ("ledger.v2_20230919", make_part_name(0), ""),
        ("undated_2023", ".crc", "ignored"),
    ]
    table = _make_string_table(["folder", "file_name", "content"], *rows)
    modified_times = [
        UTC_TIMESTAMPS[0] + timedelta(seconds=index) for index in range(len(rows))
    ]
    return table.add_column(2, "modified_ts", pa.array(modified_times, INSTANT))


def bundle_files(_: random.Random) -> pa.Table:
    header, first_line, *remaining_lines = POSITIONS.splitlines(keepends=True)
    malformed_data = (
        POSITIONS
        + b'|4.00||x\n5|n/a||x\n6|6.00\n\n7|7.00|""|\n'
        + header
        + b'8|8.00|"torn\n'
    )
    payloads = {
        "a_back_feed_2309190400": POSITIONS,
        "a_back_feed_2309190500": POSITIONS,
        "a_back_feed_2309190600": b"".join([header, *remaining_lines, first_line]),
        "a_back_feed_2309190700": malformed_data + b'"|y\n' + first_line + b"9|",
        "a_back_feed_2309230400": b"note|exposure_id|updated_ts\nmoved|2|2023-04-01 15:15:00\nlate|3|yesterday\n",
        "a_back_feed_2310020400": header,
        "a_back_feed_2313450400": malformed_data,
        "old.v2_back_feed_2309190400": POSITIONS.replace(b'""y""', b'\0"y\0"'),
        "ctl_odd_back_feed_2309190400_back_feed_2309200400": b"no line feed",
        "hollow_back_feed_2309190400": b"",
    }
    bundles = {
        base_name: make_bundle(base_name, payload, POSITIONS_DDL)
        for base_name, payload in payloads.items()
    }
    bundles["a_back_feed_2309190600"][
        "ddl"
    ] = b"amount|decimal(14,2)\nexposure_id|bigint\n\nnote|string\nday_rk|string"
    bundles["a_back_feed_2309230400"][
        "ddl"
    ] = b"note|string\nstray\nnote|int\nday|a|b\n# Partition Information|\nx|int"
    bundles["a_back_feed_2310020400"]["ddl"] = b""

    mutations = {
        "cut": ("data", lambda data: data[:-9]),
        "plain": ("data", gzip.decompress),
        "nothing": ("data", lambda data: b""),
        "trailing": ("data", lambda data: data + b"junk"),
        "members": (
            "data",
            lambda data: gzip.compress(POSITIONS[:7]) + gzip.compress(POSITIONS[7:]),
        ),
        "short": ("data", lambda data: gzip.compress(header + first_line)),
        "altered": (
            "data",
            lambda data: gzip.compress(POSITIONS.replace(b"3.00", b"4.00")),
        ),
        "half_control": ("control", lambda control: control[:100]),
        "no_count": ("control", lambda control: control.replace(b"|5|", b"||")),
        "huge_count": (
            "control",
            lambda control: control.replace(b"|5|", b"|" + b"9" * 30 + b"|"),
        ),
        "padded_count": (
            "control",
            lambda control: control.replace(b"|5|", b"|005|").replace(
                b"09-20", b"09-31"
            ),
        ),
        "other_name": (
            "control",
            lambda control: control.replace(b"\nother", b"\nanother"),
        ),
        "final_lf": ("control", lambda control: control + b"\n"),
    }
    for stem, (kind, mutate) in mutations.items():
        files = bundles[f"{stem}_back_feed_2309190400"] = make_bundle(
            f"{stem}_back_feed_2309190400", POSITIONS
        )
        files[kind] = mutate(files[kind])
    for kind in ("data", "control", "ddl", "marker"):
        files = bundles[f"no_{kind}_back_feed_2309190400"] = make_bundle(
            f"no_{kind}_back_feed_2309190400", POSITIONS
        )
        del files[kind]

    start_ts = datetime(2023, 9, 25, 23, 0, tzinfo=timezone.utc)
    misnamed_bundles = {
        "a": {"marker": b""},
        "_back_feed_2309190400": {"marker": b""},
        "a_back_feed_23091904": {"data": b""},
    }
    rows = make_file_rows(bundles | misnamed_bundles, start_ts)
    for index, row in enumerate(rows):
        row["modified_ts"] += timedelta(seconds=index * 7 % 13 * 600.7)
    return pa.Table.from_pylist(rows)


def restored_files(chance: random.Random) -> pa.Table:
    return bundle_files(chance)


def documents(chance: random.Random) -> pa.Table:
    table = _make_random_table(
        chance,
        40,
        **{name: (TEXTS, pa.string()) for name in ("text", "lang", "source")},
    )
    return table.add_column(0, "doc_id", [chance.sample(range(200), 40)]).append_column(
        "n_chars", [[5] * 40]
    )


def labels(chance: random.Random) -> pa.Table:
    table = _make_random_table(
        chance,
        100,
        **{name: ([0, 1, None], pa.int32()) for name in ("quality", "toxic")},
    )
    return table.add_column(0, "doc_id", [chance.sample(range(200), 100)])


def pages(chance: random.Random) -> pa.Table:
    table = _make_random_table(
        chance, 10, url=(TEXTS, pa.string()), html=(TEXTS, pa.string())
    )
    return table.add_column(0, "page_id", [chance.sample(range(200), 10)])


def _make_random_table(
    chance: random.Random, row_count: int, **columns: tuple[list, pa.DataType]
) -> pa.Table:
    return pa.table(
        {
            name: pa.array(chance.choices(values, k=row_count), dtype)
            for name, (values, dtype) in columns.items()
        }
    )


def _make_string_table(column_names: list[str], *rows: tuple) -> pa.Table:
    return pa.table(
        [pa.array(column, pa.string()) for column in zip(*rows)], column_names
    )
