"""Match reports as columns: Markdown, commentary prompts and screening, HTML pages.

Every report is built with string and array functions inside its match's
row, so all matches render in parallel and no text passes through the
driver. Lists are sliced to fixed lengths before they are formatted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.text import strip_whitespace

REPORT_PLAYERS = 10
REPORT_INTERVALS = 5
REPORT_LINEUP_ROWS = 22
REPORT_SNIPPETS = 5
SNIPPET_CHARS = 500
PROMPT_CONTEXT_CHARS = 1600

# Commentary screening: minimum length and phrases that mark a boilerplate reply.
MIN_COMMENTARY_CHARS = 350
BOILERPLATE_PHRASES = (
    "el contexto proporcionado",
    "no se proporciona suficiente información",
    "en cuanto a la pregunta específica",
    "algunas posibles preguntas",
    "en resumen, el informe proporciona",
)
COMMENTARY_HEADING = "## Comentario del modelo"
NO_COMMENTARY_NOTE = "_No se añadió comentario del modelo: ninguna respuesta superó la revisión._"
SYSTEM_PROMPT = (
    "Eres un analista de fútbol. Comenta el partido solo con las métricas y el contexto dados, "
    "citando cifras concretas y nombres de equipos o jugadores. No inventes datos."
)


def _num(c: Column, places: int) -> Column:
    return F.format_number(F.coalesce(c.cast("double"), F.lit(0.0)), places)


def _lines(arr: Column, fmt) -> Column:
    return F.array_join(F.transform(arr, fmt), "\n")


def render_markdown(summary: DataFrame, display: DataFrame) -> DataFrame:
    """A nine-section Markdown report per match: `(match_id, markdown)`.

    `display` holds the match's display contexts (`match_id, display_order,
    title, text`). A match without metrics gets a short notice instead.
    """
    contexts = display.groupBy("match_id").agg(
        F.array_sort(F.collect_list(F.struct("display_order", "title", "text"))).alias("contexts")
    )
    rows = summary.join(contexts, "match_id", "left").withColumn(
        "contexts", F.coalesce("contexts", F.array().cast("array<struct<display_order:int,title:string,text:string>>"))
    )
    t = F.col("totals")
    lead_team = F.col("top_team_by_total_events")
    header = F.concat_ws(
        "\n",
        F.concat(F.lit("# Informe del partido "), F.col("match_id")),
        F.lit(""),
        F.lit("## 1. Resumen"),
        F.format_string(
            "- Eventos: %s · Pases: %s (%s completados) · Tiros: %s · Goles: %s",
            t["events"], t["passes"], t["successful_passes"], t["shots"], t["goals"],
        ),
        F.concat(F.lit("- xG total: "), _num(t["xg_total"], 3), F.lit(" · OBV neto: "), _num(t["obv_total_net"], 3)),
        F.concat(F.lit("- Faltas: "), t["fouls_committed"].cast("string"), F.lit(" · Recuperaciones: "),
                 t["ball_recoveries"].cast("string"), F.lit(" · Presiones: "), t["pressures"].cast("string")),
        F.concat(F.lit("- Equipo con más eventos: "), F.coalesce(lead_team["team"], F.lit("-"))),
        F.concat(F.lit("- Jugador con más participación: "),
                 F.coalesce(F.col("top_player_by_participation.player"), F.lit("-"))),
    )
    teams = F.concat_ws(
        "\n",
        F.lit("## 2. Equipos"),
        F.lit("| Equipo | Eventos | Pases | % pase | Tiros | Goles | xG | Recuperaciones |"),
        F.lit("|---|---|---|---|---|---|---|---|"),
        _lines(F.col("team_metrics"), lambda r: F.format_string(
            "| %s | %d | %d | %s | %d | %d | %s | %d |", r["team"], r["total_events"], r["passes"],
            _num(r["pass_success_rate"], 2), r["shots"], r["goals"], _num(r["xg_total"], 3), r["ball_recoveries"],
        )),
    )
    players = F.concat_ws(
        "\n",
        F.lit("## 3. Jugadores más participativos"),
        _lines(F.slice("player_metrics_top10", 1, REPORT_PLAYERS), lambda r: F.format_string(
            "%d. %s (%s, %s): %d acciones, contribución %s", r["rank"], r["player"], r["team"],
            F.coalesce(r["position"], F.lit("-")), r["participation_total"], _num(r["game_contribution"], 3),
        )),
    )
    intervals = F.concat_ws(
        "\n",
        F.lit("## 4. Tramos de mayor intensidad"),
        _lines(F.slice("intensity_top10", 1, REPORT_INTERVALS), lambda r: F.format_string(
            "- %s, minutos %d-%d: %d eventos", r["team"], r["minute_interval_start"], r["minute_interval_end"],
            r["events_in_interval"],
        )),
    )
    lineups = F.when(
        F.size("lineups_top30") > 0,
        F.concat_ws(
            "\n",
            F.lit("## 5. Alineaciones"),
            _lines(F.slice("lineups_top30", 1, REPORT_LINEUP_ROWS), lambda r: F.format_string(
                "- %s · %s %s (%s)", r["team"], F.coalesce(r["jersey_number"].cast("string"), F.lit("-")),
                F.coalesce(r["player"], F.lit("-")), F.coalesce(r["position"], F.lit("-")),
            )),
        ),
    )
    context = F.concat_ws(
        "\n",
        F.lit("## 6. Contexto documental"),
        _lines(F.col("contexts"), lambda c: F.concat(F.lit("- "), c["title"])),
        F.lit(""),
        _lines(F.slice("contexts", 1, REPORT_SNIPPETS), lambda c: F.concat(
            F.lit("> **"), c["title"], F.lit("**: "), F.substring(c["text"], 1, SNIPPET_CHARS)
        )),
    )
    reading = F.concat_ws(
        "\n",
        F.lit("## 7. Lectura táctica"),
        F.concat(F.lit("- Dominio territorial: "), F.coalesce(lead_team["team"], F.lit("-")),
                 F.lit(" con "), F.coalesce(lead_team["total_events"].cast("string"), F.lit("0")), F.lit(" eventos.")),
        F.concat(F.lit("- Mejor recuperador: "), F.coalesce(F.col("top_team_by_recoveries.team"), F.lit("-")),
                 F.lit(" ("), F.coalesce(F.col("top_team_by_recoveries.ball_recoveries").cast("string"), F.lit("0")),
                 F.lit(" recuperaciones).")),
        F.concat(F.lit("- Mayor peligro (xG): "), F.coalesce(F.col("top_team_by_xg.team"), F.lit("-")),
                 F.lit(" con "), _num(F.col("top_team_by_xg.xg_total"), 3), F.lit(".")),
        F.concat(F.lit("- Tramo más intenso: "), F.coalesce(F.col("highest_intensity_interval.team"), F.lit("-")),
                 F.lit(", minuto "), F.coalesce(F.col("highest_intensity_interval.minute_interval_start").cast("string"), F.lit("-")),
                 F.lit(".")),
    )
    sources = F.concat_ws(
        "\n",
        F.lit("## 8. Fuentes"),
        F.lit("- Métricas calculadas a partir de los eventos del partido."),
        _lines(F.col("contexts"), lambda c: F.concat(F.lit("- Documento: "), c["title"])),
    )
    conclusion = F.concat_ws(
        "\n",
        F.lit("## 9. Conclusión"),
        F.concat(F.coalesce(lead_team["team"], F.lit("Ningún equipo")),
                 F.lit(" llevó la iniciativa; el partido terminó con "), t["goals"].cast("string"),
                 F.lit(" goles y "), _num(t["xg_total"], 3), F.lit(" de xG total.")),
    )
    full = F.concat_ws("\n\n", header, teams, players, intervals, lineups, context, reading, sources, conclusion)
    notice = F.concat(
        F.lit("# Informe del partido "), F.coalesce(F.col("match_id"), F.lit("")),
        F.lit("\n\nNo se encontraron métricas para este partido.")
    )
    return rows.select("match_id", F.when(F.col("status") == "ok", full).otherwise(notice).alias("markdown"))


def commentary_prompts(compact: DataFrame, packed: DataFrame) -> DataFrame:
    """One prompt per match for optional commentary: `(match_id, system, user)`."""
    joined = compact.join(packed.select("match_id", "block"), "match_id", "left")
    summary_json = F.to_json(F.struct(*[F.col(c) for c in compact.columns]))
    user = F.concat(
        F.lit("Métricas del partido (JSON):\n"), summary_json,
        F.lit("\n\nContexto documental:\n"), F.coalesce(F.col("block"), F.lit("")),
        F.lit("\n\nEscribe un comentario táctico breve del partido."),
    )
    return joined.select("match_id", F.lit(SYSTEM_PROMPT).alias("system"), user.alias("user"))


def leader_names(team_leaders: DataFrame, player_leaders: DataFrame) -> DataFrame:
    """Per match, the lower-cased non-empty team and player names of its seven leader rows."""
    names = team_leaders.select("match_id", F.col("team").alias("name")).unionByName(
        player_leaders.select("match_id", F.col("team").alias("name"))
    ).unionByName(player_leaders.select("match_id", F.col("player").alias("name")))
    return (
        names.select("match_id", F.lower("name").alias("name"))
        .filter(F.col("name").isNotNull() & (F.col("name") != ""))
        .groupBy("match_id")
        .agg(F.collect_set("name").alias("names"))
    )


def screen_commentary(replies: DataFrame, names: DataFrame) -> DataFrame:
    """Accept or reject each reply: `(reply_id, match_id, accepted, reason)`.

    Checks, first failure wins: at least 350 characters, no boilerplate
    phrase, a digit, and one of the match's leader names when it has any.
    """
    t = strip_whitespace(F.coalesce(F.col("text"), F.lit("")))
    joined = replies.join(names, "match_id", "left").withColumn("t", t).withColumn("low", F.lower("t"))
    boilerplate = None
    for phrase in BOILERPLATE_PHRASES:
        c = F.col("low").contains(phrase)
        boilerplate = c if boilerplate is None else (boilerplate | c)
    names_col = F.coalesce(F.col("names"), F.array().cast("array<string>"))
    reason = (
        F.when(F.length("t") < MIN_COMMENTARY_CHARS, F.lit("too_short"))
        .when(boilerplate, F.lit("boilerplate"))
        .when(~F.col("t").rlike("\\p{Nd}"), F.lit("no_digit"))
        .when((F.size(names_col) > 0) & ~F.exists(names_col, lambda n: F.col("low").contains(n)), F.lit("no_name"))
    )
    return joined.select("reply_id", "match_id", reason.isNull().alias("accepted"), reason.alias("reason"), "t")


def assemble_reports(markdown: DataFrame, screened: DataFrame) -> DataFrame:
    """Append a rule and each match's first accepted commentary, or a note that none was added."""
    first = (
        screened.filter("accepted")
        .withColumn("n", F.row_number().over(Window.partitionBy("match_id").orderBy("reply_id")))
        .filter(F.col("n") == 1)
        .select("match_id", F.col("t").alias("commentary"))
    )
    joined = markdown.join(first, "match_id", "left")
    headed = F.when(F.col("commentary").startswith("##"), F.col("commentary")).otherwise(
        F.concat(F.lit(COMMENTARY_HEADING + "\n\n"), F.col("commentary"))
    )
    tail = F.when(F.col("commentary").isNotNull(), headed).otherwise(F.lit(NO_COMMENTARY_NOTE))
    return joined.select("match_id", F.concat(F.col("markdown"), F.lit("\n\n---\n\n"), tail).alias("markdown"))


def escape_html(text: Column) -> Column:
    """Escape & < > \" ' (ampersand first) and keep line breaks as `<br>`."""
    out = F.coalesce(text, F.lit(""))
    for raw, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")):
        out = F.replace(out, F.lit(raw), F.lit(entity))
    return F.replace(out, F.lit("\n"), F.lit("<br>\n"))


def render_html(body: Column, generated_at: Column) -> Column:
    """A standalone UTF-8 page holding the escaped body; Markdown is not rendered."""
    return F.concat(
        F.lit('<!DOCTYPE html>\n<html lang="es">\n<head>\n<meta charset="utf-8">\n<title>Informe del partido</title>\n'
              "</head>\n<body>\n<p>Generado: "),
        generated_at,
        F.lit(' UTC</p>\n<div class="report">'),
        body,
        F.lit("</div>\n</body>\n</html>\n"),
    )


def utc_stamp(ts: Column) -> Column:
    """A UTC timestamp as `yyyy-MM-dd HH:mm:ss`."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), "yyyy-MM-dd HH:mm:ss")
