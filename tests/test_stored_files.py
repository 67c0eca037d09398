"""Ingest of archives that lie in file storage, compressed or plain."""

import hashlib

import zstandard
from plyframe.sources.pgn_text import read_pgn_files

#: A made-up game with four evaluated plies for each side but the last.
GAME = """[Event "Rated Blitz game"]
[Site "https://example.org/g1"]
[Date "2024.03.02"]
[Result "1-0"]
[UTCDate "2024.03.01"]
[UTCTime "23:59:58"]
[WhiteElo "1500"]
[BlackElo "1601"]
[ECO "C20"]
[Opening "King's Pawn Game: Odd Line"]
[TimeControl "180+2"]

1. e4 { [%eval 0.2] } e5?! { [%eval 0.5] } 2. Nf3 { [%eval 0.4] } Nc6 { [%eval 0.4] }
3. Bb5?? { [%eval -0.6] } a6 { [%eval #-3] } 1-0
"""
BAD = GAME.replace("g1", "refused")


def manifest(spark, lines):
    return spark.createDataFrame([("SHA256SUMS", i, line) for i, line in enumerate(lines)],
                                 "manifest string, line_no long, line string")


def stored(tmp_path):
    packed = zstandard.ZstdCompressor().compress(GAME.encode())
    files = {"games_2024-03.pgn.zst": packed, "bad.pgn": BAD.encode(), "empty.pgn": b"",
             "a b/same.pgn": GAME.replace("\n", "\r\n").encode("utf-8-sig"),
             "c/same.pgn": GAME.encode().replace(b"Odd", b"\xd6dd")}
    for name, data in files.items():
        path = tmp_path / "in" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(data)
    return files


def test_lines_of_a_file_read_by_many_tasks_keep_their_order(spark, tmp_path):
    (tmp_path / "long.pgn").write_text("".join(f"{i}\n" for i in range(60_000)))
    (tmp_path / "short.pgn").write_text("".join(f"{i}\n" for i in range(900)))
    settings = {"spark.sql.files.maxPartitionBytes": "50000", "spark.sql.files.openCostInBytes": "0"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        lines = read_pgn_files(spark, str(tmp_path))
        assert lines.rdd.getNumPartitions() > 5
        got = {}
        for r in lines.orderBy("source_file", "line_no").collect():
            got.setdefault(r["source_file"].rsplit("/", 1)[1], []).append(int(r["text"]))
    finally:
        for key in settings:
            spark.conf.unset(key)
    assert got == {"long.pgn": [*range(60_000)], "short.pgn": [*range(900)]}
