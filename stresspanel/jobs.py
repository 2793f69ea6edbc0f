"""Every named job of the library, by name."""

from __future__ import annotations

from stresspanel.plans import approx, bank, corpus, early_warning, evaluation, news, reports, scoring, state, views
from stresspanel.streaming import call_reports as stream_filings
from stresspanel.streaming import headlines as stream_news

JOBS = {
    "build_state_panel": state.build_state_panel,
    "validate_state_summary": state.validate_state_summary,
    "state_stress_summary": state.state_stress_summary,
    "rolling_roa_volatility": state.rolling_roa_volatility,
    "news_window_bounds": state.news_window_bounds,
    "panel_year_domain": state.panel_year_domain,
    "clean_labelled_phrases": news.clean_labelled_phrases,
    "train_sentiment_classifier": news.train_sentiment_classifier,
    "parse_headline_dates": news.parse_headline_dates,
    "policy_headline_filter": news.policy_headline_filter,
    "score_policy_headlines": news.score_policy_headlines,
    "headline_sentiment_index": news.headline_sentiment_index,
    "policy_news_volume": news.policy_news_volume,
    "keyword_year_hits": news.keyword_year_hits,
    "ticker_year_volume": news.ticker_year_volume,
    "headline_feed_quality": news.headline_feed_quality,
    "state_sentiment_index": news.state_sentiment_index,
    "sector_year_sentiment": news.sector_year_sentiment,
    "policy_news_dispersion": news.policy_news_dispersion,
    "ticker_sentiment_monitor": news.ticker_sentiment_monitor,
    "phrase_terms": corpus.phrase_terms,
    "term_vocabulary": corpus.term_vocabulary,
    "phrase_tfidf": corpus.phrase_tfidf,
    "corpus_label_balance": corpus.corpus_label_balance,
    "score_state_panel": scoring.score_state_panel,
    "build_scored_state_panel": scoring.build_scored_state_panel,
    "forecast_next_year_stress": scoring.forecast_next_year_stress,
    "build_scored_panel_from_csv": scoring.build_scored_panel_from_csv,
    "fit_bad_year_model": scoring.fit_bad_year_model,
    "fit_severity_model": scoring.fit_severity_model,
    "feature_scaling_stats": scoring.feature_scaling_stats,
    "evaluate_feature_sets": evaluation.evaluate_feature_sets,
    "expanding_window_backtest": evaluation.expanding_window_backtest,
    "sentiment_gain_test": evaluation.sentiment_gain_test,
    "holdout_brier_prauc": evaluation.holdout_brier_prauc,
    "permutation_importance": evaluation.permutation_importance,
    "signal_decay_by_horizon": early_warning.signal_decay_by_horizon,
    "realtime_bank_backtest": early_warning.realtime_bank_backtest,
    "holdout_split_sizes": evaluation.holdout_split_sizes,
    "watchlist_recall_rule_based": evaluation.watchlist_recall_rule_based,
    "watchlist_recall_stress_score": evaluation.watchlist_recall_stress_score,
    "state_sentiment_sensitivity": reports.state_sentiment_sensitivity,
    "state_sensitivity_intervals": reports.state_sensitivity_intervals,
    "top_hurt_states": reports.top_hurt_states,
    "top_early_response_states": reports.top_early_response_states,
    "smoothed_sentiment_index": reports.smoothed_sentiment_index,
    "lead_lag_sentiment_correlation": reports.lead_lag_sentiment_correlation,
    "exposure_weighted_stress": reports.exposure_weighted_stress,
    "explore_scatter": views.explore_scatter,
    "explore_sentiment_trend": views.explore_sentiment_trend,
    "explore_region_map": views.explore_region_map,
    "explore_state_ranking": views.explore_state_ranking,
    "exposure_map": views.exposure_map,
    "region_label_points": views.region_label_points,
    "region_boundary_checks": views.region_boundary_checks,
    "latest_scored_year": views.latest_scored_year,
    "unmatched_region_names": views.unmatched_region_names,
    "suggest_region_names": views.suggest_region_names,
    "merge_call_report_amendments": bank.merge_call_report_amendments,
    "build_bank_panel": bank.build_bank_panel,
    "bank_stress_summary": bank.bank_stress_summary,
    "score_bank_panel": bank.score_bank_panel,
    "evaluate_bank_feature_sets": bank.evaluate_bank_feature_sets,
    "bank_sentiment_sensitivity": bank.bank_sentiment_sensitivity,
    "bank_watchlist_recall_stress_score": bank.bank_watchlist_recall_stress_score,
    "filing_event_sentiment": bank.filing_event_sentiment,
    "filing_revision_impact": bank.filing_revision_impact,
    "reconcile_filings_with_summary": bank.reconcile_filings_with_summary,
    "region_stress_summary": reports.region_stress_summary,
    "spatial_stress_clusters": reports.spatial_stress_clusters,
    "state_sentiment_sensitivity_by_region": reports.state_sentiment_sensitivity_by_region,
    "approx_bad_year_labels": approx.approx_bad_year_labels,
    "approx_feature_medians": approx.approx_feature_medians,
    "approx_distinct_titles_per_year": approx.approx_distinct_titles_per_year,
    "approx_heavy_tickers": approx.approx_heavy_tickers,
    "approx_headline_term_frequency": approx.approx_headline_term_frequency,
    "approx_state_droa_quantiles": approx.approx_state_droa_quantiles,
    "stream_ingest_headlines": stream_news.stream_ingest_headlines,
    "stream_policy_news_counts": stream_news.stream_policy_news_counts,
    "stream_sentiment_index": stream_news.stream_sentiment_index,
    "stream_daily_ticker_counts": stream_news.stream_daily_ticker_counts,
    "stream_call_report_upsert": stream_filings.stream_call_report_upsert,
}
