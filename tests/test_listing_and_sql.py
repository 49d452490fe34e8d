import os

from hourtally.plans.sql_runner import run_sql
from hourtally.sources.listing import list_objects, origins_frame, source_file_manifest

from tests.golden import FOLDER, write_golden, write_lines


def test_listing_keeps_every_object_of_configured_origins(spark, workdir):
    landing = os.path.join(workdir, "landing")
    write_golden(landing)
    open(os.path.join(landing, FOLDER, "_done"), "w").close()
    with open(os.path.join(landing, FOLDER, "manifest.csv"), "w") as fh:
        fh.write("a.json.gz\n")
    write_lines(landing, "some-partition/legacy-import/2024-01-01/x.json.gz", ['{"a_unique_identifier":1}'])
    write_lines(landing, "some-partition/prod-app/2024-02-30/y.json.gz", ['{"a_unique_identifier":1}'])
    manifest = source_file_manifest(list_objects(spark, landing), origins_frame(spark)).collect()
    got = {(r.object_key, r.event_origin, r.folder_day, r.is_event_file) for r in manifest}
    assert got == {
        (f"{FOLDER}/a.json.gz", "prod-app", "2024-01-01", True),
        (f"{FOLDER}/b.json.gz", "prod-app", "2024-01-01", True),
        (f"{FOLDER}/manifest.csv", "prod-app", "2024-01-01", False),
    }
