"""Tests that compare salvaged records with ground truth by applying known, synthetic corruption to valid bundles."""

import gzip
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq

from feedwright.frames import as_schema
from feedwright.jobs.deliveries import salvage_damaged_files, salvage_restored_files
from feedwright.receiving.salvage import Expectations, salvage_records
from tests import plain
from tests.plain import make_files_df, make_bundle

HEADER = b"id|owner|amount|day\n"
TEXT = (
    HEADER
    + b'1|"a\nb"|1.00|tue\n2|b|2.00|tue\n2|b|2.00|tue\n3|c|3.50|tue\n4|d|4.00|tue\n'
)
PREVIOUS_DAY_TEXT = TEXT.replace(b"tue", b"mon").replace(b"3.50", b"3.00")
CORRUPT_GZIP_TAIL = gzip.compress(TEXT[-9:], 0).replace(b"4.00", b"5.00")
ALL_IDS = [1, 2, 2, 3, 4]

# Case name -> (received data file, expected damage type, expected recovered IDs, expected evidence).
CASES = {
    "sound": (gzip.compress(TEXT), None, [], set()),
    "plain": (TEXT, "not_gzipped", ALL_IDS, {"checksum"}),
    "no_trailer": (gzip.compress(TEXT)[:-8], "cut_off", ALL_IDS, {"checksum"}),
    "cut": (
        gzip.compress(TEXT, compresslevel=0)[:-10],
        "cut_off",
        [1, 2, 2, 3],
        {"intact"},
    ),
    "short": (
        gzip.compress(TEXT.replace(b"3|c|3.50|tue\n", b"")),
        "shortened",
        [1, 2, 2, 4],
        {"intact"},
    ),
    "twice": (gzip.compress(TEXT * 2), "doubled", ALL_IDS, {"checksum"}),
    "one_and_a_half": (
        gzip.compress(TEXT + TEXT[:-30]),
        "doubled",
        ALL_IDS,
        {"checksum"},
    ),
    "restarted_in_quotes": (
        gzip.compress(HEADER + b'9|z|9.00|tue\n1|"a' + TEXT),
        "doubled",
        ALL_IDS,
        {"checksum"},
    ),
    "two_beginnings": (
        gzip.compress(HEADER + TEXT[:-30]),
        "doubled",
        [1, 2],
        {"intact"},
    ),
    "other_day": (
        gzip.compress(TEXT[:-2] + b"d\n"),
        "altered",
        [1, 2, 2],
        {"corroborated"},
    ),
    "other_owner": (
        gzip.compress(TEXT.replace(b"|c|", b"|x|")),
        "altered",
        [1, 2, 2, 4],
        {"corroborated"},
    ),
    "other_amount": (
        gzip.compress(TEXT.replace(b"2.00", b"9.00", 1)),
        "altered",
        [1, 2, 4],
        {"corroborated"},
    ),
    "other_new_amount": (
        gzip.compress(TEXT.replace(b"3.50", b"9.50")),
        "altered",
        [1, 2, 2, 4],
        {"corroborated"},
    ),
    "other_key": (
        gzip.compress(TEXT.replace(b"2|b", b"7|b", 1)),
        "altered",
        [1, 2, 4],
        {"corroborated"},
    ),
    "bit_rot": (
        gzip.compress(TEXT, 0).replace(b"|c|", b"|x|"),
        "corrupt",
        [1, 2, 2, 4],
        {"corroborated"},
    ),
    "rot_in_last_member": (
        gzip.compress(TEXT[:-9]) + CORRUPT_GZIP_TAIL,
        "corrupt",
        [1, 2, 2, 3],
        {"intact"},
    ),
    "junk_at_end": (gzip.compress(TEXT) + b"junk", "corrupt", ALL_IDS, {"checksum"}),
}


def test_salvages_records_for_each_damage_type(spark):
    bundles = {}
    for stem, (data, *_) in CASES.items():
        prev_base = f"{stem}_back_feed_2309180400"
        base = f"{stem}_back_feed_2309190400"
        bundles |= {
            prev_base: make_bundle(prev_base, PREVIOUS_DAY_TEXT),
            base: make_bundle(base, TEXT) | {"data": data},
        }
    schema = as_schema("id int, owner string, amount decimal(9,2), day string")
    recovered_df, withheld_df = salvage_records(
        make_files_df(spark, bundles), Expectations(schema, "id", ["day"], ["owner"])
    )
    rows = sorted(recovered_df.collect())
    for stem, (_, damage, ids, evidence) in CASES.items():
        case_rows = [row for row in rows if row.stem == stem]
        assert ([row.id for row in case_rows], {row.evidence for row in case_rows}) == (
            ids,
            evidence,
        ), stem
        assert all(row.damage == damage for row in case_rows), stem
    reasons = {(row.stem, row.record): row.reason for row in withheld_df.collect()}
    assert set(reasons.values()) == {
        "torn",
        "bad_id",
        "second_copy",
        "contradicted",
        "unconfirmed",
    }
    assert (
        reasons["other_new_amount", "3|c|9.50|tue"]
        == reasons["other_key", "7|b|2.00|tue"]
        == "unconfirmed"
    )


def test_accuracy_on_held_out_deliveries(spark, sample_dir, tmp_path):
    files = pq.read_table(f"{sample_dir}/bundle_files.parquet").to_pylist()
    bundles = plain.group_files_by_bundle(
        {file["file_name"]: file["content"] for file in files}
    )
    corruptions = [
        lambda text: gzip.compress(text)[:-40],
        lambda text: gzip.compress(text + text),
        lambda text: gzip.compress(text.replace(b"|USD|", b"|USE|", 1)),
        lambda text: gzip.compress(re.sub(rb"\.\d\d\b", rb"1\g<0>", text, count=1)),
        lambda text: gzip.compress(re.sub(rb"\n\d", rb"\g<0>7", text, count=2)),
    ]
    expected, unaltered = Counter(), set()
    for index, (base, bundle) in enumerate(sorted(bundles.items())[::4]):
        text = plain.try_decompress(bundle.get("data")) or b""
        header, *records = plain.records(text) or [""]
        if (
            bundle.get("control", b"").endswith(plain.md5(text).encode())
            and b"|USD|" in text
            and header not in records
        ):
            bundle["data"] = corruptions[index % 5](text)
            unaltered |= {base} if index % 5 < 2 else set()
            rows = (
                dict(zip(plain.fields(header), plain.fields(record)))
                for record in records
            )
            expected.update(
                (base, row["exposure_id"], row["currency"], row["amount"])
                for row in rows
            )
    received_table = pa.Table.from_pylist(
        plain.make_file_rows(bundles, files[0]["modified_ts"])
    )
    pq.write_table(received_table, tmp_path / "bundle_files.parquet")

    def count_records(df):
        exprs = (
            "stem || '_back_feed_' || run_rk",
            "string(exposure_id)",
            "currency",
            "string(amount)",
        )
        return Counter(map(tuple, df.selectExpr(*exprs).collect()))

    recovered = count_records(
        salvage_damaged_files(spark, str(tmp_path), str(tmp_path / "out"))
    )
    withheld_df = spark.read.parquet(str(tmp_path / "out" / "withheld")).filter(
        "reason = 'unconfirmed'"
    )
    unconfirmed = count_records(withheld_df.select("stem", "run_rk", "values.*"))
    damaged = {base for base, *_ in expected}
    verifiable = Counter(row for row in expected.elements() if row[0] in unaltered)
    assert len(damaged) > 10 and not [
        row for row in recovered - expected if row[0] in damaged
    ]
    assert (recovered & verifiable).total() > 0.95 * verifiable.total()
    assert (recovered + unconfirmed & expected).total() > 0.95 * expected.total()


def test_records_recovered_from_damaged_backup_match_source_files(
    spark, sample_dir, tmp_path
):
    files = pq.read_table(f"{sample_dir}/restored_files.parquet").to_pylist()
    bundles = plain.group_files_by_bundle(
        {file["file_name"]: file["content"] for file in files}
    )
    recovered_df = salvage_restored_files(spark, sample_dir, str(tmp_path))
    counts_by_bundle = defaultdict(Counter)
    for row in recovered_df.selectExpr(
        "stem", "run_rk", "evidence", "string(exposure_id)", "string(amount)"
    ).collect():
        counts_by_bundle[f"{row.stem}_back_feed_{row.run_rk}"][
            row.exposure_id, row.amount
        ] += 1
    compared_count = 0
    for base, bundle in bundles.items():
        text = plain.try_decompress(bundle.get("data")) or bundle.get("data", b"")
        restart_offset = text.find(text.partition(b"\n")[0] + b"\n", 1)
        candidates = (
            [text[:restart_offset], text[restart_offset:]]
            if restart_offset > 0
            else [bundle.get("data", b"")]
        )
        for data in [
            data
            for data in candidates
            if bundle.get("control", b"").endswith(plain.md5(data).encode())
        ][:1]:
            header, *records = map(plain.fields, plain.records(data))
            rows = [
                dict(zip(header, record))
                for record in records
                if len(record) == len(header)
            ]
            assert counts_by_bundle[base] == Counter(
                (row["exposure_id"], row.get("amount")) for row in rows
            ), base
            compared_count += 1
    assert compared_count > 1 and len(counts_by_bundle) > compared_count
