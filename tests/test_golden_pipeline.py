import os

import pytest
from pyspark.sql import functions as F
from hourtally.sources.lines import read_event_lines, read_events_json

from tests.golden import FOLDER, write_golden, write_lines


def _lines(spark, landing):
    return read_event_lines(spark, os.path.join(landing, "some-partition"), root=landing)


def test_lines_are_numbered_per_file(spark, workdir):
    landing = os.path.join(workdir, "landing")
    write_golden(landing)
    rows = _lines(spark, landing).collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r.object_key, []).append(r.line_no)
    assert sorted(by_file) == [f"{FOLDER}/a.json.gz", f"{FOLDER}/b.json.gz"]
    assert sorted(by_file[f"{FOLDER}/a.json.gz"]) == list(range(1, 8))
    assert sorted(by_file[f"{FOLDER}/b.json.gz"]) == [1, 2]


def test_read_events_json_strict(spark, workdir):
    landing = os.path.join(workdir, "landing")
    write_golden(landing)
    ok = read_events_json(spark, os.path.join(landing, "some-partition"), root=landing)
    assert ok.count() == 9
    assert ok.where(F.col("a_unique_identifier") == 4).count() == 1
    write_lines(landing, f"{FOLDER}/c.json.gz", ['{"a_unique_identifier":3.7}'])
    with pytest.raises(Exception, match="invalid event line"):
        read_events_json(spark, os.path.join(landing, "some-partition"), root=landing).collect()
