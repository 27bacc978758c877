"""Build the dashboard's tiles, bars and table rows as one DataFrame and render it as a static HTML page."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollcrew.functions.text import null_to_empty
from pollcrew.model import PRECINCT_IDENTITY
from pollcrew.operators import coverage
from pollcrew.relational.grouping import top_n_overall, union_all
from pollcrew.relational.numbering import with_row_number

TILES, HEALTH, NEEDIEST, DISTRICTS, DETAIL = PANELS = (
    "tiles",
    "health",
    "neediest",
    "districts",
    "detail",
)
ITEM_COLUMNS = ("panel", "item_no", "label", "value", "cells")

# Display labels for the counts from `coverage.dashboard_tiles` and for the detail table columns.
_TILE_LABELS = {
    "total_precincts": "Total Precincts",
    "critical": "Critical (<50%)",
    "needs_attention": "Needs Attention",
    "good": "Good Coverage",
}
_BIN_LABELS = {
    "health_0_25": "0-25%",
    "health_25_50": "25-50%",
    "health_50_75": "50-75%",
    "health_75_100": "75-100%",
}
_DETAIL_HEADINGS = {
    "priority": "Priority",
    "district": "District",
    "precinct": "Precinct",
    "health": "Health",
    "captain": "Captain",
    "opener": "Opener",
    "closer": "Closer",
    "equipment_drop": "Equipment drop-off",
    "equipment_pickup": "Equipment pick-up",
}
_PANEL_TITLES = {
    TILES: "Precincts by priority",
    HEALTH: "Precincts by staffing health",
    NEEDIEST: "Where volunteers are needed most (need score of 100)",
    DISTRICTS: "Mean staffing health by district (%)",
    DETAIL: "The first precincts by district and name",
}

# Carriage returns are escaped because browsers would otherwise normalise them to line feeds.
_HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "\r": "&#13;"}

_STYLE = """
:root { color-scheme: light dark; --paper: #fcfcfb; --ink: #0b0b0b; --aside: #52514e; --rule: #e1e0d9; --bar: #2a78d6 }
@media (prefers-color-scheme: dark) {
  :root { --paper: #1a1a19; --ink: #ffffff; --aside: #c3c2b7; --rule: #383835; --bar: #3987e5 }
}
body { max-width: 64rem; margin: 2rem auto; padding: 0 1rem; font: 15px/1.4 system-ui, sans-serif;
  background: var(--paper); color: var(--ink); print-color-adjust: exact }
h2 { margin: 2rem 0 .5rem; font-size: 1.05rem }
time, th, .label { color: var(--aside) }
td, .label { overflow-wrap: anywhere }
.tile { display: inline-grid; min-width: 9rem; margin: 0 .5rem .5rem 0; padding: 1rem; border: 1px solid var(--rule);
  border-radius: 8px }
.tile .value { font-size: 2rem; font-weight: 600 }
.bar { display: grid; grid-template-columns: minmax(6rem, 30%) 1fr 5rem; gap: .75rem; align-items: center }
.bar:hover, tbody tr:hover { background: var(--rule) }
.bar .value { text-align: right; font-variant-numeric: tabular-nums }
.track { padding: 5px 0; border-left: 1px solid var(--aside) }
.fill { display: block; height: 14px; border-radius: 0 4px 4px 0; background: var(--bar) }
table { width: 100%; border-collapse: collapse }
th, td { padding: .35rem .5rem; border-bottom: 1px solid var(--rule); text-align: left }
"""


def build_dashboard_items(report: DataFrame) -> DataFrame:
    """Convert a needs report to one row of `ITEM_COLUMNS` per tile, bar and table row.

    Items are numbered from 1 within each panel. `cells` is set only for table rows. `share` is set
    only for bars and holds the bar's width as a percentage of the full chart width.
    """

    def build_count_items(panel: str, labels: dict[str, str]) -> list[Column]:
        return [
            F.struct(
                *_build_item_columns(panel, F.lit(item_no), F.lit(label), F.col(name))
            )
            for item_no, (name, label) in enumerate(labels.items(), start=1)
        ]

    counts = coverage.dashboard_tiles(report).select(
        F.inline(
            F.array(
                *build_count_items(TILES, _TILE_LABELS),
                *build_count_items(HEALTH, _BIN_LABELS),
            )
        ),
        F.greatest(*_BIN_LABELS, F.lit(1)).alias("scale"),
    )
    districts = with_row_number(
        coverage.compute_district_health(report), ["district"], "place"
    )
    details = top_n_overall(
        report, PRECINCT_IDENTITY, coverage.DETAIL_PANEL_LIMIT, "place"
    )
    details = details.withColumn(
        "health", F.concat(F.col("health_percent").cast("string"), F.lit("%"))
    )
    items = [
        counts,
        coverage.get_lowest_health_precincts(report).select(
            *_build_item_columns(NEEDIEST, "need_rank", "precinct", "need_score")
        ),
        districts.select(
            *_build_item_columns(DISTRICTS, "place", "district", "avg_health")
        ),
        details.select(
            *_build_item_columns(DETAIL, "place", "precinct", "health_percent"),
            F.array(*_DETAIL_HEADINGS).alias("cells"),
        ),
    ]
    share = F.when(
        ~F.col("panel").isin(TILES, DETAIL),
        100 * F.col("value") / F.coalesce("scale", F.lit(100)),
    )
    return union_all(items).select(*ITEM_COLUMNS, share.alias("share"))


def _build_item_columns(panel: str, *fields: Column | str) -> list[Column]:
    item_no, label, value = (
        F.col(field) if isinstance(field, str) else field for field in fields
    )
    typed_columns = F.lit(panel), item_no.cast("int"), label, value.cast("double")
    return [column.alias(name) for column, name in zip(typed_columns, ITEM_COLUMNS)]


def render_page_lines(items: DataFrame, generated_at: datetime) -> DataFrame:
    """Render the items as the ordered `line` rows of a self-contained HTML page with no scripts."""
    panel = F.col("panel")
    lines = items.select(
        F.array_position(F.lit(list(PANELS)), panel).alias("section"),
        "item_no",
        F.when(panel == TILES, _render_tile())
        .when(panel == DETAIL, _render_table_row())
        .otherwise(_render_bar())
        .alias("line"),
    )
    template_parts = items.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(F.lit(_render_page_template(generated_at)))
    )
    lines = lines.union(template_parts.select(F.col("pos") + 1, F.lit(0), "col"))
    return lines.orderBy("section", "item_no").select("line")


def _render_page_template(generated_at: datetime) -> list[str]:
    """Return the HTML that precedes each panel's items, followed by the page's closing tags."""
    generated_utc = generated_at.astimezone(timezone.utc)
    head = (
        '<!DOCTYPE html>\n<html lang="en">\n<head>\n<meta charset="utf-8">\n'
        '<meta name="viewport" content="width=device-width, initial-scale=1">\n'
        f"<title>Staffing dashboard</title>\n<style>{_STYLE}</style>\n</head>\n<body>\n<h1>Staffing dashboard</h1>\n"
        f'<time datetime="{generated_utc:%Y-%m-%dT%H:%M:%SZ}">Generated {generated_utc:%Y-%m-%d %H:%M} UTC</time>'
    )
    prefixes = [head, *["</section>"] * (len(PANELS) - 1)]
    parts = [
        f'{prefix}\n<section id="{panel}">\n<h2>{_PANEL_TITLES[panel]}</h2>'
        for prefix, panel in zip(prefixes, PANELS)
    ]
    parts[
        -1
    ] += f"\n<table>\n<thead><tr><th>{'</th><th>'.join(_DETAIL_HEADINGS.values())}</th></tr></thead>\n<tbody>"
    return [*parts, "</tbody>\n</table>\n</section>\n</body>\n</html>"]


def _escape_html(text: Column | str) -> Column:
    text = null_to_empty(text)
    for character, entity in _HTML_ENTITIES.items():
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text


def _format_value() -> Column:
    is_count = F.col("panel").isin(TILES, HEALTH)
    return F.when(is_count, F.format_number("value", 0)).otherwise(
        F.format_number("value", 1)
    )


def _render_tile() -> Column:
    markup = '<div class="tile"><span class="label">%s</span><span class="value">%s</span></div>'
    return F.format_string(markup, _escape_html("label"), _format_value())


def _render_bar() -> Column:
    markup = (
        '<div class="bar" title="%1$s: %2$s"><span class="label">%1$s</span>'
        '<span class="track"><span class="fill" style="width: %3$.2f%%"></span></span>'
        '<span class="value">%2$s</span></div>'
    )
    return F.format_string(markup, _escape_html("label"), _format_value(), "share")


def _render_table_row() -> Column:
    return F.concat(
        F.lit("<tr><td>"),
        F.array_join(F.transform("cells", _escape_html), "</td><td>"),
        F.lit("</td></tr>"),
    )
