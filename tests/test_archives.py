"""Archive listing and CSV ingestion, on hand-built archives and the test tables."""

import io
import os
import tarfile
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from brewlens.plans.archives import (
    archive_quarantine,
    ingest_review_archives,
    list_archive_members,
    load_archive_folder,
    load_archives_inferred,
)
from brewlens.schema import CSV_COLUMNS, DATA_MEMBER
from brewlens.sources.archives import (
    DECIMAL_COLUMNS,
    WHOLE_COLUMNS,
    ArchiveIngest,
    Unpacked,
    column_types,
    list_members,
    typed_table,
)
from tests.csv_brute import parse_reviews

TYPES = {c: int if c in WHOLE_COLUMNS else float if c in DECIMAL_COLUMNS else str for c in CSV_COLUMNS}
HEADER = ",".join(CSV_COLUMNS)

# Made-up export text for the tests: quoting, padding, null markers, a line
# break inside quotes, and malformed records (short, long, bad number).
ODD_CSV = "\n".join([
    HEADER,
    '1, Alpha Brewing ,1300000000,4,3.5,4,ann,Stout,4,4,"The ""Big"" One",NA,10',
    '2,"Beta, Inc ",1300000001,3,3,3,,IPA,3,3,"Line\nBreak",5.5,11',
    '3,"",1300000002,4.5,4,4,bob,Lager,4,4,Plain,  6.25 ,12',
    '4,Gamma,1300000003,4,4',
    '5,Delta,1300000004,4,4,4,cy,Ale,4,4,X,5.0,13,extra',
    '6,Eps,notatime,4,4,4,dee,Ale,4,4,Y,5.0,14',
    '7,Ünïcode Brau,1300000005,5,5,5,Éva,Weizen,5,5,Zed,4.9,15',
]) + "\n"


def _tar(members: dict[str, str], dirs=("beer_reviews",)) -> bytes:
    buf = io.BytesIO()
    with tarfile.open(fileobj=buf, mode="w:gz") as tar:
        for d in dirs:
            info = tarfile.TarInfo(d)
            info.type = tarfile.DIRTYPE
            tar.addfile(info)
        for name, text in members.items():
            data = text.encode("utf-8")
            info = tarfile.TarInfo(name)
            info.size = len(data)
            tar.addfile(info, io.BytesIO(data))
    return buf.getvalue()


@pytest.fixture(scope="module")
def odd_archives(spark):
    rows = [
        (1, "a.tar.gz", _tar({DATA_MEMBER: ODD_CSV, "beer_reviews/README.txt": "made up",
                              "__MACOSX/beer_reviews/._beer_reviews.csv": "xx"})),
        (2, "b.tar.gz", _tar({"beer_reviews/README.txt": "no data here"})),
        (3, "c.tar.gz", _tar({"Beer_Reviews/beer_reviews.csv": HEADER + "\n1,a,1,1,1,1,a,a,1,1,a,1,1\n"})),
    ]
    return spark.createDataFrame(rows, "archive_id long, path string, content binary")


def test_members_listed_without_directories(odd_archives):
    got = sorted(tuple(r) for r in list_members(odd_archives).collect())
    assert (1, DATA_MEMBER, len(ODD_CSV.encode()), True) in got
    assert (2, "beer_reviews/README.txt", 12, False) in got
    assert (3, "Beer_Reviews/beer_reviews.csv", len(HEADER) + 27, False) in got
    assert all(not p.endswith("beer_reviews") for _, p, _, _ in got)
    assert len(got) == 5


def test_ingest_follows_the_format_rules(spark, odd_archives):
    ingest = ArchiveIngest(spark, tempfile.mkdtemp(prefix="ingest-", dir=tempfile.gettempdir()))
    ingest.run(odd_archives)
    got = {r["brewery_id"]: r for r in ingest.reviews().collect()}
    assert sorted(got) == [1, 2, 3, 7]
    assert got[1]["brewery_name"] == "Alpha Brewing" and got[1]["beer_name"] == 'The "Big" One'
    assert got[1]["beer_abv"] is None
    assert got[2]["brewery_name"] == "Beta, Inc " and got[2]["beer_name"] == "Line\nBreak"
    assert got[2]["review_profilename"] is None
    assert got[3]["brewery_name"] is None and got[3]["beer_abv"] == 6.25
    assert got[7]["brewery_name"] == "Ünïcode Brau" and got[7]["review_profilename"] == "Éva"
    assert got[1]["archive_id"] == 1
    assert got[1]["review_time"].timestamp() == 1300000000
    bad = ingest.quarantine().collect()
    assert sorted(r["raw_record"].split(",")[0] for r in bad) == ["4", "5", "6"]
    assert {r["archive_id"] for r in bad} == {1}


def test_rerun_adds_each_archive_once(spark, odd_archives):
    root = tempfile.mkdtemp(prefix="ingest-", dir=tempfile.gettempdir())
    ingest = ArchiveIngest(spark, root)
    # a run that stopped after writing its reviews but before its ledger entry leaves nothing visible
    Unpacked(odd_archives).reviews().drop("raw_record").write.parquet(f"{root}/reviews/run=stopped")
    assert ingest.reviews().count() == 0
    ingest.run(odd_archives)
    first = ingest.reviews().count()
    ingest.run(odd_archives)
    assert ingest.reviews().count() == first == 4
    assert ingest.ledger().count() == 3


def _one_archive(spark, text):
    return spark.createDataFrame([(1, _tar({DATA_MEMBER: text}))], "archive_id long, content binary")


def test_columns_are_found_by_name(spark):
    # made-up exports: the same record in two column orders, and a header that lacks a column
    values = dict(zip(CSV_COLUMNS, "1,B,1300000000,4,3.5,3,ann,Stout,2.5,2,Big,5.5,10".split(",")))
    turned = list(reversed(CSV_COLUMNS))
    texts = [",".join(order) + "\n" + ",".join(values[c] for c in order) + "\n" for order in (CSV_COLUMNS, turned)]
    plain, reordered = (Unpacked(_one_archive(spark, t)).reviews().collect() for t in texts)
    assert plain == reordered and plain[0]["review_aroma"] == 3.5 and plain[0]["raw_record"] is None
    lacking = texts[0].replace("review_aroma", "smell")
    assert Unpacked(_one_archive(spark, lacking)).reviews().first()["raw_record"].startswith("1,B,")


@pytest.mark.parametrize("abv, good", [("5", True), ("+.5e1", True), ("5d", False), ("0x5", False), ("5 %", False), ("Infinity", False)])
def test_numbers_are_strict(spark, abv, good):
    text = f"{HEADER}\n1,B,1300000000,4,4,4,ann,Stout,4,4,Big,{abv},10\n"
    got = Unpacked(_one_archive(spark, text)).reviews().first()
    assert (got["raw_record"] is None) == good and (got["beer_abv"] == 5.0) == good


def test_types_follow_from_all_values(spark):
    # made-up columns: whole, decimal, too large for bigint, one late text value, empty, and a name in another case
    rows = Unpacked(_one_archive(spark, 'a,b,c,d,e,A\n1,1.5,1,1,NA,x\n-2,2,99999999999999999999,2,"",y\n,3,3,"2,x",,z\nshort\n')).fields()
    types = column_types(rows)
    assert sorted(tuple(r) for r in types.collect()) == [
        ("A", "string", 3, 0), ("a", "bigint", 2, 1), ("b", "double", 3, 0), ("c", "double", 3, 0),
        ("d", "string", 3, 0), ("e", "string", 0, 3),
    ]
    table = typed_table(rows, types)
    assert table.columns == ["archive_id", "A", "a_", "b", "c", "d", "e"]
    assert sorted(r["b"] for r in table.collect()) == [1.5, 2.0, 3.0]


def test_columns_without_records_are_reported(spark):
    assert [tuple(r) for r in column_types(Unpacked(_one_archive(spark, "only")).fields()).collect()] == [("only", "string", 0, 0)]


def test_inferred_load_of_the_archives(spark, medium):
    root = tempfile.mkdtemp(prefix="inferred-", dir=tempfile.gettempdir()) + "/table"
    types = {r["column_name"]: r for r in load_archives_inferred(spark, medium, root=root).collect()}
    table = spark.read.parquet(root)
    assert set(types) >= set(CSV_COLUMNS)
    total = table.count()
    assert all(r["n_values"] + r["n_nulls"] == total for r in types.values())
    assert dict(table.dtypes) == {"archive_id": "bigint"} | {c: r["data_type"] for c, r in types.items()}
    assert types["beer_name"]["n_values"] == table.where(F.col("beer_name").isNotNull()).count()


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_ingest_matches_plain_reader(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = ingest_review_archives(spark, data_dir)
    got = got.withColumn("review_time", F.unix_seconds("review_time"))
    actual = sorted((tuple(r[1:]) for r in got.select("archive_id", *CSV_COLUMNS).collect()), key=str)
    expected = []
    for _, content in duckdb.sql(f"SELECT archive_id, content FROM '{data_dir}/review_archives.parquet'").fetchall():
        with tarfile.open(fileobj=io.BytesIO(content), mode="r:gz") as tar:
            text = tar.extractfile(DATA_MEMBER).read().decode("utf-8")
        expected += parse_reviews(text, TYPES, CSV_COLUMNS)[0]
    assert actual == sorted(expected, key=str)


def test_listing_on_test_tables(spark, medium):
    got = list_archive_members(spark, medium).collect()
    ids = {r[0] for r in duckdb.sql(f"SELECT archive_id FROM '{medium}/review_archives.parquet'").fetchall()}
    assert {r["archive_id"] for r in got if r["is_data"]} <= ids
    assert all(r["is_data"] == (r["member_path"] == DATA_MEMBER) for r in got)


def test_quarantine_matches_plain_reader(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    got = sorted((r["archive_id"], r["raw_record"]) for r in archive_quarantine(spark, data_dir).collect())
    expected = []
    for aid, content in duckdb.sql(f"SELECT archive_id, content FROM '{data_dir}/review_archives.parquet'").fetchall():
        with tarfile.open(fileobj=io.BytesIO(content), mode="r:gz") as tar:
            text = tar.extractfile(DATA_MEMBER).read().decode("utf-8")
        expected += [(aid, raw) for raw in parse_reviews(text, TYPES, CSV_COLUMNS)[1]]
    assert got == sorted(expected)


def test_folder_of_files(spark, tmp_path):
    """Made-up files: whole, without data, cut short, and no archive at all."""
    folder, root = tmp_path / "in", str(tmp_path / "out")
    folder.mkdir()
    whole = _tar({DATA_MEMBER: ODD_CSV})
    files = {"1.tar.gz": whole, "a b+ü%20.tar.gz": whole, "2.tar.gz": _tar({"README.txt": "x"}), "cut.tar.gz": whole[:-9], "note.txt": b"hello", "empty": b""}
    for name, content in files.items():
        (folder / name).write_bytes(content)
    counts = {"1.tar.gz": (4, 3, True), "a b+ü%20.tar.gz": (4, 3, True), "2.tar.gz": (0, 0, True)}
    expected = {(n, len(c), *counts.get(n, (None, None, False))) for n, c in files.items()}
    for _ in range(2):
        assert {tuple(r) for r in load_archive_folder(spark, str(folder), root=root).collect()} == expected
    ingest = ArchiveIngest(spark, root, "file_name", "string")
    assert ingest.reviews().count() == 8 and {r[0] for r in ingest.quarantine().collect()} == {"1.tar.gz", "a b+ü%20.tar.gz"}
    (folder / "cut.tar.gz").write_bytes(whole)  # delivered anew, now whole
    assert load_archive_folder(spark, str(folder), root=root).where("complete").count() == 4
    assert ingest.reviews().count() == 12
