import os
import subprocess
import sys

from bidlens.plans.reports import region_funnel_report

RUN_WITHOUT_FOLDER = """
import sys
from bidlens.plans.reports import region_count_report
from bidlens.session import local_session
print("rows", region_count_report(local_session(2, 2), sys.argv[1]).count())
"""


def test_funnel_report_is_appended_once(spark, sf0001):
    appended = []
    report = region_funnel_report(spark, sf0001, appended.append)
    assert appended == [report]


def test_a_local_session_needs_no_checkpoint_folder(sf0001):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = os.environ | {"PYTHONPATH": root}
    run = subprocess.run([sys.executable, "-c", RUN_WITHOUT_FOLDER, sf0001], env=env, capture_output=True, text=True, timeout=300)
    assert run.returncode == 0, run.stderr[-2000:]
    assert int(run.stdout.split("rows")[1]) > 0
