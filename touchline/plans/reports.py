"""Jobs that render match reports, commentary prompts and screening, and store the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import context as C
from touchline.operators import reports as R
from touchline.operators import summary as S
from touchline.operators.commentary_check import check_numbers, match_facts
from touchline.plans.context import MatchContext
from touchline.plans.inputs import MatchFeed, read_table
from touchline.plans.summary import summaries
from touchline.session import work_dir


def _stamp(generated_at: str | None):
    return F.lit(generated_at) if generated_at else R.utc_stamp(F.current_timestamp())


def _markdown(ctx: MatchContext) -> DataFrame:
    display = ctx.display.join(ctx.filled.select("match_id", "title", "text"), ["match_id", "title"], "left")
    return R.render_markdown(summaries(ctx.feed), display.select("match_id", "display_order", "title", "text"))


def _screened(ctx: MatchContext) -> DataFrame:
    names = R.leader_names(ctx.team_leaders, ctx.player_leaders)
    return R.screen_commentary(ctx.table("model_replies"), names)


def report_markdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Markdown report of every match."""
    return _markdown(MatchContext(spark, tables_dir))


def commentary_prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One commentary prompt per match: instructions, compact summary and packed context."""
    ctx = MatchContext(spark, tables_dir)
    packed = C.pack_contexts(ctx.prioritized, ctx.facts, ctx.team_order, R.PROMPT_CONTEXT_CHARS)
    return R.commentary_prompts(S.compact_summary(summaries(ctx.feed)), packed)


def screen_commentary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accept or reject every model reply."""
    return _screened(MatchContext(spark, tables_dir)).drop("t")


def check_commentary_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every number in the model replies, and whether a metric of the match bears it out."""
    feed = MatchFeed(spark, tables_dir, reuse=True)
    return check_numbers(feed.table("model_replies"), match_facts(feed.team_metrics, feed.player_metrics, feed.intensity))


def assemble_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each match report with its first accepted commentary, or a note that none was added."""
    ctx = MatchContext(spark, tables_dir)
    return R.assemble_reports(_markdown(ctx), _screened(ctx))


def report_html(spark: SparkSession, tables_dir: str, generated_at: str | None = None) -> DataFrame:
    """Each model reply's text as a standalone escaped HTML page."""
    replies = read_table(spark, tables_dir, "model_replies")
    body = R.escape_html(F.col("text"))
    return replies.select("reply_id", body.alias("body")).withColumn("html", R.render_html(F.col("body"), _stamp(generated_at)))


def write_reports(reports: DataFrame, path: str) -> None:
    """Store one Markdown and one HTML file per match, written by the executors. Reports that are there already are an error."""
    by_match = reports.repartition("match_id")
    by_match.select("match_id", "markdown").write.partitionBy("match_id").text(f"{path}/markdown")
    by_match.select("match_id", "html").write.partitionBy("match_id").text(f"{path}/html")


def generate_match_reports(
    spark: SparkSession, tables_dir: str, output: str | None = None, generated_at: str | None = None
) -> DataFrame:
    """The whole report job: every match's report with commentary, as Markdown and HTML, stored per match."""
    ctx = MatchContext(spark, tables_dir)
    assembled = R.assemble_reports(_markdown(ctx), _screened(ctx))
    pages = assembled.withColumn("html", R.render_html(R.escape_html(F.col("markdown")), _stamp(generated_at)))
    stored = pages.checkpoint(eager=True)
    write_reports(stored, output or work_dir(spark, "reports"))
    return stored
