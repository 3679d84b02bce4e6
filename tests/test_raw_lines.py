"""Lines and byte offsets of raw files, read in one range or in many."""

import pytest
from lakeloom.sinks.files import write_raw_files
from lakeloom.sources.files import lines_with_offsets, scan_raw_lines

MARK = b"\xef\xbb\xbf"
# Made-up contents: line ends of both kinds, none, invalid bytes, byte-order marks.
FILES = {
    "plain": b"one\ntwo\r\n\nthree", "ended": b"a\nb\n", "empty": b"", "end": b"\n", "returns": b"a\r\r\nb\rc\r\nd\r",
    "marked": MARK + b"x\r\ny", "mark": MARK, "marked end": MARK + b"\nz\n", "marked twice": MARK + MARK + b"a\n" + MARK,
    "invalid": b"\xff\xfe\n\xc5\n\x00ok\n", "long+[b] \xc5\xbc".encode("latin-1").decode("utf-8"):
        MARK + b"".join(b"%d %s\r\n" % (i, b"\xc5\xbc\xff" * (i % 40)) for i in range(3000)) + b"rest",
}


def plain_lines(content):
    at, found = 0, []
    while at < len(content):
        end = content.find(b"\n", at)
        if end < 0:
            found.append((at, content[at:]))
            break
        found.append((at, content[at:end].removesuffix(b"\r")))
        at = end + 1
    return found


WANTED = sorted((name, *line) for name, content in FILES.items() for line in plain_lines(content))


@pytest.fixture
def files(spark):
    return spark.createDataFrame([(k, bytearray(v)) for k, v in FILES.items()], "name string, content binary")


@pytest.mark.parametrize("range_bytes", ["128m", "1000b", "7777b"])
def test_ranges_do_not_change_lines(spark, files, tmp_path, range_bytes):
    write_raw_files(files, str(tmp_path / "raw"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", range_bytes)
    try:
        rows = scan_raw_lines(spark, str(tmp_path / "raw")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted((r.file_path.rpartition("/")[2], r.offset, bytes(r.body)) for r in rows) == WANTED


def test_files_as_values_give_the_same_lines(files):
    rows = lines_with_offsets(files, "name").selectExpr("file_path", "offset", "binary(body) AS body").collect()
    assert sorted((r.file_path, r.offset, bytes(r.body)) for r in rows) == WANTED
