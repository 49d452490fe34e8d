import os
import subprocess
import sys

from tests.golden import write_golden

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_hourly_job_from_the_command_line(workdir):
    events = os.path.join(workdir, "events")
    write_golden(events)
    work = os.path.join(workdir, "work")
    env = {**os.environ, "PYTHONPATH": REPO}
    out = subprocess.run(
        [sys.executable, "-m", "hourtally", "hourly-job", "--events", events, "--key", "2024-01-01-11:00",
         "--origin", "prod-app", "--work", work, "--table", "cli_rollup"],
        cwd=workdir, env=env, capture_output=True, text=True, timeout=600,
    )
    assert out.returncode == 0, out.stderr[-2000:]
    assert "2024-01-01 10:00:00" in out.stdout and "prod-app" in out.stdout
    assert os.path.isdir(os.path.join(work, "lake"))
