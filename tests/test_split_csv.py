"""Large CSV files are read by several tasks, whatever their fields hold."""

import csv
import random
import tempfile

import pytest

from rivulet.sources.files import CSV_OPTIONS, read_csv_folder
from tests.helpers import bag


@pytest.fixture
def small_blocks(spark):
    """A session that cuts files every few hundred bytes."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "300")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    return session


def _write(rows):
    folder = tempfile.mkdtemp(prefix="rivulet-csv-")
    for k in range(2):
        with open(f"{folder}/{k}.csv", "w", newline="", encoding="utf-8") as f:
            csv.writer(f, lineterminator="\n").writerows(rows[k::2])
    return folder


def test_fields_with_line_breaks_and_quotes(small_blocks):
    rng = random.Random(3)
    parts = ["a", ",", '"', "\n", "é", " ", "\n\n", '""', "x" * 40]
    rows = [(i, "".join(rng.choices(parts, k=rng.randint(1, 30))), f"end{i}") for i in range(300)]
    rows[7] = (7, "line\n" * 400, "over several blocks")
    folder = _write(rows)
    got = read_csv_folder(small_blocks, folder, "id INT, text STRING, last STRING")
    assert bag(got.collect()) == bag(rows)
    assert small_blocks.read.text(folder).rdd.getNumPartitions() > 20
    whole = small_blocks.read.schema("id INT, text STRING, last STRING").options(**CSV_OPTIONS).csv(folder)
    assert bag(got.collect()) == bag(whole.collect())


@pytest.mark.parametrize("line", ["7,only two", "x7,not a number,z", "1,one,too,many"])
def test_a_malformed_line_fails_the_job(small_blocks, line):
    folder = _write([(i, "plain", "row") for i in range(100)])
    with open(f"{folder}/0.csv", "a") as f:
        f.write(line + "\n")
    # Also when only other columns are asked for.
    with pytest.raises(Exception, match="(?i)malformed"):
        read_csv_folder(small_blocks, folder, "id INT, text STRING, last STRING").select("text").collect()
