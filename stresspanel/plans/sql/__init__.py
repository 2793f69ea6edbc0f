"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each file computes one result over the raw tables registered as views under
their names.  ``reference_sql(name)`` assembles a self-contained statement:
the derived tables a file builds on are prepended as CTEs, in order.
"""

from __future__ import annotations

from pathlib import Path

from stresspanel.functions.text import english_stop_words

_HERE = Path(__file__).parent

# Query name -> (SQL file, derived tables it reads, in dependency order).
REFERENCE = {
    "build_state_panel": ("state_panel", ()),
    "state_stress_summary": ("state_stress_summary", ("state_panel",)),
    "news_window_bounds": ("news_window_bounds", ("state_panel",)),
    "panel_year_domain": ("panel_year_domain", ("state_panel",)),
    "rolling_roa_volatility": ("rolling_roa_volatility", ("state_panel",)),
    "policy_headline_filter": ("policy_headline_filter", ("state_panel", "news_window_bounds", "headline_dates")),
    "policy_news_volume": ("policy_news_volume",
                           ("state_panel", "news_window_bounds", "headline_dates", "policy_headline_filter")),
    "keyword_year_hits": ("keyword_year_hits",
                          ("state_panel", "news_window_bounds", "headline_dates", "policy_headline_filter")),
    "ticker_year_volume": ("ticker_year_volume", ("headline_dates",)),
    "clean_labelled_phrases": ("clean_labelled_phrases", ()),
    "phrase_terms": ("phrase_terms", ("clean_labelled_phrases",)),
    "term_vocabulary": ("term_vocabulary", ("clean_labelled_phrases", "phrase_terms")),
    "phrase_tfidf": ("phrase_tfidf", ("clean_labelled_phrases", "phrase_terms", "term_vocabulary")),
    "corpus_label_balance": ("corpus_label_balance", ("clean_labelled_phrases",)),
    "exposure_map": ("exposure_map", ("state_panel",)),
    "region_boundary_checks": ("region_boundary_checks", ()),
    "merge_call_report_amendments": ("merged_filings", ()),
    "build_bank_panel": ("bank_panel", ("merged_filings",)),
    "bank_stress_summary": ("bank_stress_summary", ("merged_filings", "bank_panel")),
    "parse_headline_dates": ("parse_headline_dates", ("headline_dates",)),
    "validate_state_summary": ("validate_state_summary", ()),
    "unmatched_region_names": ("unmatched_region_names", ("state_panel",)),
    "latest_scored_year": ("latest_scored_year",
                           ("state_panel", "news_window_bounds", "headline_dates", "policy_headline_filter",
                            "policy_news_volume")),
    "headline_feed_quality": ("headline_feed_quality", ()),
    "approx_heavy_tickers": ("approx_heavy_tickers", ("headline_dates",)),
}


def _stop_word_list() -> str:
    return "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in english_stop_words()) + "]"


def load(name: str) -> str:
    text = (_HERE / f"{name}.sql").read_text(encoding="utf-8")
    return text.replace("{stop_words}", _stop_word_list())


def with_views(query: str, *views: str) -> str:
    """``query`` preceded by CTEs named after ``views``, each loaded from its own file."""
    lines = query.strip().rstrip(";").splitlines()
    head = [ln for ln in lines if ln.startswith("--")]
    body = "\n".join(ln for ln in lines if not ln.startswith("--")).strip()
    if not views:
        return "\n".join(head + [body])
    ctes = ",\n".join(f"{v} AS (\n{load(v).strip().rstrip(';')}\n)" for v in views)
    if body.upper().startswith("WITH "):
        return "\n".join(head + [f"WITH {ctes},\n{body[5:]}"])
    return "\n".join(head + [f"WITH {ctes}", body])


def reference_sql(name: str) -> str:
    file, views = REFERENCE[name]
    return with_views(load(file), *views)
