"""Every job by name, for the command line and for tests."""

from __future__ import annotations

from tapelake.plans import history_jobs as H
from tapelake.plans import ingest_jobs as I
from tapelake.plans import live_jobs as L
from tapelake.plans import probe_jobs as R
from tapelake.plans import serving_jobs as S
from tapelake.streaming import alerts as AL
from tapelake.streaming import hourly as HO
from tapelake.streaming import monitor as M
from tapelake.streaming import publish as PU
from tapelake.streaming import recent as RC
from tapelake.streaming import rolling as RO
from tapelake.streaming import speed as SP

JOBS = {
    # historical trades
    "read_trade_tape": H.read_trade_tape_job,
    "enrich_trades": H.enrich_trades_job,
    "trade_count": H.trade_count_job,
    "symbol_summary": H.symbol_summary_job,
    "monthly_vwap": H.monthly_vwap_job,
    "monthly_volatility": H.monthly_volatility_job,
    "monthly_liquidity": H.monthly_liquidity_job,
    "monthly_ohlcv": H.monthly_ohlcv_job,
    "monthly_market_report": H.monthly_market_report_job,
    "hourly_volume": H.hourly_volume_job,
    "top_hourly_volume": H.top_hourly_volume_job,
    "top_trades": H.top_trades_job,
    "watchlist_trades": H.watchlist_trades_job,
    "validate_trade_tape": H.validate_trade_tape_job,
    "trade_tape_quarantine": H.trade_tape_quarantine_job,
    "duplicate_trades": H.duplicate_trades_job,
    "batch_views_job": H.batch_views_job,
    "view_release_job": H.view_release_job,
    "baseline_refresh_job": H.baseline_refresh_job,
    "monthly_update_job": H.monthly_update_job,
    "baselines_for_month": H.baselines_for_month_job,
    "batch_trends": H.batch_trends_job,
    "return_correlation": H.return_correlation_job,
    "clean_history_job": H.clean_history_job,
    "candle_history_job": H.candle_history_job,
    "price_drawdowns": H.price_drawdowns_job,
    "shock_contagion": H.shock_contagion_job,
    # live ingest
    "parse_trade_payloads": I.parse_trade_payloads_job,
    "build_speed_items": I.build_speed_items_job,
    "quarantine_feed_rejects": I.quarantine_feed_rejects_job,
    "reject_reason_counts": I.reject_reason_counts_job,
    "normalize_exchange_feed": I.normalize_exchange_feed_job,
    "producer_publish_job": I.producer_publish_job,
    "decode_envelopes": I.decode_envelopes_job,
    "ingest_counts": I.ingest_counts_job,
    "envelope_redeliveries": I.envelope_redeliveries_job,
    "envelope_ingest_job": I.envelope_ingest_job,
    # live store
    "upsert_latest_items": L.upsert_latest_items_job,
    "expire_items": L.expire_items_job,
    "speed_log_compaction": L.speed_log_compaction_job,
    "recent_trades": L.recent_trades_job,
    "latest_trade": L.latest_trade_job,
    "recent_average_value": L.recent_average_value_job,
    "same_millisecond_collisions": L.same_millisecond_collisions_job,
    "ingest_lag_summary": L.ingest_lag_summary_job,
    "ingest_lag_percentiles": L.ingest_lag_percentiles_job,
    "rolling_trade_metrics": L.rolling_trade_metrics_job,
    # serving panels
    "liquidity_health": S.liquidity_health_job,
    "vwap_deviation": S.vwap_deviation_job,
    "contagion_scores": S.contagion_scores_job,
    "contagion_all_pairs": S.contagion_all_pairs_job,
    "live_ticker": S.live_ticker_job,
    "dashboard_snapshot_job": S.dashboard_snapshot_job,
    "live_dashboard_job": S.live_dashboard_job,
    "liquidity_health_history": S.liquidity_health_history_job,
    "liquidity_incidents": S.liquidity_incidents_job,
    "contagion_history": S.contagion_history_job,
    # probe logs
    "ticker_freshness": R.ticker_freshness_job,
    "latency_summary": R.latency_summary_job,
    "latency_percentiles": R.latency_percentiles_job,
    "latency_by_ingest_rate": R.latency_by_ingest_rate_job,
    "benchmark_report_job": R.benchmark_report_job,
    # streaming
    "speed_ingest_stream": SP.speed_ingest_stream_job,
    "producer_to_store_stream": SP.producer_to_store_stream_job,
    "ingest_counts_stream": SP.ingest_counts_stream_job,
    "recent_trades_stream": RC.recent_trades_stream_job,
    "rolling_trade_metrics_append": RO.rolling_trade_metrics_append_job,
    "monitor_stream": M.monitor_stream_job,
    "monitor_refresh_stream": M.monitor_refresh_stream_job,
    "live_store_job": HO.live_store_job,
    "trade_spike_alerts": AL.trade_spike_alerts_job,
    "live_publish_stream": PU.live_publish_stream_job,
}
