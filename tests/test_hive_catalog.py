"""The metastore path: catalog scan and Hive's function module, in a
Hive-enabled session of its own process."""

import json
import os
import subprocess
import sys
import tempfile

import duckdb


def test_hive_catalog_scan_and_functions(small):
    scratch = tempfile.mkdtemp(prefix="rivulet-hive-")
    job = os.path.join(os.path.dirname(os.path.abspath(__file__)), "hive_session_job.py")
    proc = subprocess.run([sys.executable, job, small, scratch], capture_output=True, text=True,
                          timeout=600, cwd=scratch)
    line = next((l for l in proc.stdout.splitlines() if l.startswith("RESULT ")), None)
    assert line, proc.stderr[-3000:]
    result = json.loads(line[len("RESULT "):])
    con = duckdb.connect()
    assert result["rows"] == con.execute(f"SELECT count(*) FROM '{small}/employees.parquet'").fetchone()[0]
    assert result["loaded"] == ["hive_upper", "hive_concat_ws", "hive_nvl"]
    want = con.execute(f"""
        SELECT emp_id, upper(coalesce(name, '')), coalesce(dept_id, -1), instr(coalesce(name, ''), ' ')
        FROM '{small}/employees.parquet' ORDER BY emp_id""").fetchall()
    assert [tuple(r) for r in result["funcs"]] == [tuple(r) for r in want]
