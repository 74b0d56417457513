import os
import subprocess
import sys

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_list_names_jobs():
    out = subprocess.run([sys.executable, "-m", "promptframe", "--list"], cwd=ROOT, capture_output=True, text=True,
                         timeout=300, check=True).stdout
    names = {line.split()[0] for line in out.splitlines() if line.strip()}
    assert {"passage_search", "memory_tokens_final", "stream_memory_window", "route_dispatch"} <= names


def test_runs_a_job_to_parquet(data_root, scratch):
    import pyarrow.parquet as pq

    out = os.path.join(scratch, "passages")
    subprocess.run([sys.executable, "-m", "promptframe", "passage_search", "--base", f"{data_root}/sf0.001",
                    "--out", out], cwd=ROOT, capture_output=True, text=True, timeout=600, check=True)
    table = pq.read_table(out)
    assert table.column_names == ["query_id", "rank", "review_id", "chunk_no", "score", "page_content"]
    assert table.num_rows > 0
