"""The standalone entry points, run as separate processes."""

import glob
import os
import subprocess
import sys

import pyarrow.parquet as pq


def run_cli(*args):
    return subprocess.run([sys.executable, "-m", "strata.cli", *args], capture_output=True, text=True,
                          timeout=600, cwd=os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def test_word_count_entry_point(tmp_path):
    src = tmp_path / "in" / "a"
    src.mkdir(parents=True)
    (src / "a.txt").write_bytes(b"hello henan\nhello world\n")
    (tmp_path / "in" / "b.txt").write_bytes(b"hello henan\r\nhello zhengzhou")
    out = str(tmp_path / "out")
    assert run_cli("word-count", "--input", str(tmp_path / "in"), "--output", out).returncode == 0
    lines = {}
    for f in glob.glob(f"{out}/bucket=*/part-*"):
        bucket = int(f.split("bucket=")[1].split("/")[0])
        for line in open(f, encoding="utf-8").read().splitlines():
            word, count = line.rsplit("\t", 1)
            lines[word] = (int(count), bucket)
    assert lines == {"hello": (4, 1), "henan": (2, 1), "world": (1, 0), "zhengzhou": (1, 0)}
    again = run_cli("word-count", "--input", str(tmp_path / "in"), "--output", out)
    assert again.returncode != 0
    assert run_cli("word-count", "--input", str(tmp_path / "in"), "--output", out, "--replace").returncode == 0


def test_access_log_entry_point(tmp_path):
    logs = tmp_path / "logs"
    logs.mkdir()
    # Made-up log lines for the test.
    (logs / "access-20260301.log").write_text(
        '10.0.0.7 - - [01/March/2026:10:00:00 +0800] "GET /a HTTP/1.1" 200 5\n'
        'junk line\n'
        '10.0.0.8 - - [01/Mar/2026:10:00:01 +0000] "POST /b" - -\n', encoding="utf-8")
    out = str(tmp_path / "parquet")
    assert run_cli("access-log-to-parquet", "--input", str(logs), "--output", out).returncode == 0
    rows = sorted(tuple(r.values()) for r in pq.read_table(out).to_pylist())
    assert rows == [("10.0.0.7", "01/March/2026:10:00:00", "GET", "/a", 200),
                    ("10.0.0.8", "01/Mar/2026:10:00:01", "POST", "/b", None)]
