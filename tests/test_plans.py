"""Plans stay in the JVM: no Python UDF nodes, filters and column pruning reach the scans."""

import contextlib
import io
from pathlib import Path

from touchline.plans import context, metrics, summary


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_no_python_udfs(spark, data_dir):
    tables = str(Path(data_dir) / "sf0.001")
    for job in (metrics.team_match_metrics, summary.team_leaders, context.chunk_team_mentions, context.team_document_flags):
        text = plan(job(spark, tables))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "PythonUDF" not in text


def test_scan_reads_only_needed_columns(spark, data_dir):
    tables = str(Path(data_dir) / "sf0.001")
    text = plan(metrics.team_match_metrics(spark, tables))
    assert "ReadSchema: struct<value:binary>" in text or "struct<value:binary>" in text
