"""SQL statements of what queries return, for checking them with another engine.

Each statement reads the project's tables by name and states a query's result
with plain per-token aggregates, independent of the Spark plan that computes
it. The statements live beside the code of their queries; this module only
collects them by query name.
"""

from __future__ import annotations

from tracefold.operators import (
    anomalies,
    decoding,
    detection,
    features,
    flows,
    graph,
    ledger,
    networks,
    periods,
    profile,
    relevance,
    reports,
)
from tracefold.sources import landing
from tracefold.streaming import jobs as streaming

ORACLE_SQL: dict[str, str] = {
    "trace_features": features.TRACE_FEATURES_SQL,
    "trace_volume": features.TRACE_VOLUME_SQL,
    "protocol_mix": features.PROTOCOL_MIX_SQL,
    "ip_version_shares": features.IP_VERSION_SHARES_SQL,
    "tcp_flag_shares": features.TCP_FLAG_SHARES_SQL,
    "distinct_counts": features.DISTINCT_COUNTS_SQL,
    "most_used_ports": features.MOST_USED_PORTS_SQL,
    "most_used_addresses": features.MOST_USED_ADDRESSES_SQL,
    "token_value_counts": profile.TOKEN_VALUE_COUNTS_SQL,
    "field_moments": profile.FIELD_MOMENTS_SQL,
    "field_percentiles": profile.FIELD_PERCENTILES_SQL,
    "field_entropy": profile.FIELD_ENTROPY_SQL,
    "field_profile": profile.FIELD_PROFILE_SQL,
    "explode_tokens": decoding.EXPLODE_TOKENS_SQL,
    "decode_tcp_flags": decoding.DECODE_TCP_FLAGS_SQL,
    "encode_ipv4": decoding.ENCODE_IPV4_SQL,
    "field_quality": decoding.FIELD_QUALITY_SQL,
    "loaded_traces": reports.LOADED_TRACES_SQL,
    "scan_day_range": reports.SCAN_DAY_RANGE_SQL,
    "daily_traffic_summary": reports.DAILY_TRAFFIC_SUMMARY_SQL,
    "top_source_addresses": reports.TOP_SOURCE_ADDRESSES_SQL,
    "top_tcp_services": reports.TOP_TCP_SERVICES_SQL,
    "protocol_names_mix": reports.PROTOCOL_NAMES_MIX_SQL,
    "per_minute_traffic": reports.PER_MINUTE_TRAFFIC_SQL,
    "trace_time_quality": reports.TRACE_TIME_QUALITY_SQL,
    "duplicate_frames": reports.DUPLICATE_FRAMES_SQL,
    "traffic_matrix_prefix16": reports.TRAFFIC_MATRIX_PREFIX16_SQL,
    "address_persistence": reports.ADDRESS_PERSISTENCE_SQL,
    "new_sources_per_day": reports.NEW_SOURCES_PER_DAY_SQL,
    "interval_feature_matrix": reports.INTERVAL_FEATURE_MATRIX_SQL,
    "port_scan_sources": detection.PORT_SCAN_SOURCES_SQL,
    "syn_flood_targets": detection.SYN_FLOOD_TARGETS_SQL,
    "feature_outliers": detection.FEATURE_OUTLIERS_SQL,
    "icmp_sweep_sources": detection.ICMP_SWEEP_SOURCES_SQL,
    "dns_flood_targets": detection.DNS_FLOOD_TARGETS_SQL,
    "trace_time_quality_by_day": reports.TRACE_TIME_QUALITY_BY_DAY_SQL,
    "flow_records": flows.FLOW_RECORDS_SQL,
    "service_inventory": flows.SERVICE_INVENTORY_SQL,
    "host_degree_changes": flows.HOST_DEGREE_CHANGES_SQL,
    "feature_relevance": relevance.FEATURE_RELEVANCE_SQL,
    "beacon_pairs": flows.BEACON_PAIRS_SQL,
    "host_triangles": graph.HOST_TRIANGLES_SQL,
    "heavy_source_networks": networks.HEAVY_SOURCE_NETWORKS_SQL,
    "period_profiles": periods.PERIOD_PROFILES_SQL,
    "dedupe_anomaly_labels": anomalies.DEDUPE_ANOMALY_LABELS_SQL,
    "anomaly_label_summary": anomalies.ANOMALY_LABEL_SUMMARY_SQL,
    "anomaly_packet_match": anomalies.ANOMALY_PACKET_MATCH_SQL,
    "anomalous_traffic_share": anomalies.ANOMALOUS_TRAFFIC_SHARE_SQL,
    "ledger_latest_status": ledger.LEDGER_LATEST_STATUS_SQL,
    "failure_causes": ledger.FAILURE_CAUSES_SQL,
    "pending_feature_traces": ledger.PENDING_FEATURE_TRACES_SQL,
    "trace_manifest": landing.TRACE_MANIFEST_SQL,
    "read_traces": landing.READ_TRACES_SQL,
    "validate_traces": landing.VALIDATE_TRACES_SQL,
    "quarantine_bad_lines": landing.QUARANTINE_BAD_LINES_SQL,
    "pending_traces": landing.PENDING_TRACES_SQL,
    "reexport_diff": landing.REEXPORT_DIFF_SQL,
    "ingest_traces": landing.INGEST_TRACES_SQL,
    "ingest_restart": landing.INGEST_RESTART_SQL,
    "upsert_packets": landing.UPSERT_PACKETS_SQL,
    "provision_feature_days": landing.PROVISION_FEATURE_DAYS_SQL,
    "extract_features": landing.EXTRACT_FEATURES_SQL,
    "extract_restart": landing.EXTRACT_RESTART_SQL,
    "nightly_run": landing.NIGHTLY_RUN_SQL,
    "refresh_reexports": landing.REFRESH_REEXPORTS_SQL,
    "ingest_text_folder": landing.INGEST_TEXT_FOLDER_SQL,
    "streaming_minute_volume": streaming.STREAMING_MINUTE_VOLUME_SQL,
    "streaming_top_sources": streaming.STREAMING_TOP_SOURCES_SQL,
    "streaming_syn_alerts": streaming.STREAMING_SYN_ALERTS_SQL,
    "streaming_landing_watch": streaming.STREAMING_LANDING_WATCH_SQL,
    "streaming_ingest": landing.INGEST_TRACES_SQL,
}
