"""wellspring: workplace-wellbeing analytics as Spark DataFrame jobs.

The package turns raw wellbeing data (mood check-ins, journal texts,
questionnaires, chat turns, uploaded files and the staff roster) into the
reports a wellbeing service needs: mood calendars and histories, team feeds,
negative-streak alerts, text analysis records and data-quality reports.

Layout
------
sources/    typed table scans and table writers
functions/  reusable column expressions (time, moods, text, crisis screening)
operators/  DataFrame -> DataFrame jobs, one module per domain
plans/      runnable jobs of (spark, base_dir) that read tables and write outputs
streaming/  Structured Streaming jobs for ingest and alerting
"""

__version__ = "0.1.0"

import sys as _sys


def _ship_task_code_by_value() -> None:
    """Send the package's task-side Python (CSV parsing, classifier
    inference, the risk monitor's state function) with each task, so
    executors need no installed copy of the package."""
    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(_sys.modules[__name__])


_ship_task_code_by_value()
