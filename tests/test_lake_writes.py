import contextlib
import datetime as dt
import io
import os


def plan_text(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def _row(a, day, hour, origin):
    ts = dt.datetime.fromisoformat(f"{hour}+00:00")
    return (a, 1, "click", ts, "web", '{"k":1}', day, hour, origin)


def _files_under(root):
    out = {}
    for dirpath, _, names in os.walk(root):
        for n in names:
            if n.endswith(".parquet"):
                p = os.path.join(dirpath, n)
                out[os.path.relpath(p, root)] = os.path.getmtime(p)
    return out


def test_ingest_plan_has_no_python(spark, data_dir):
    from hourtally.plans.queries import lake_rows

    plan = plan_text(lake_rows(spark, f"{data_dir}/sf0.001"))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
