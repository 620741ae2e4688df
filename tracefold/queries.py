"""Queries over a folder of tables, one function per report.

Each function takes a SparkSession and the folder holding the project's
tables (``packets.parquet``, ``capture_lines.parquet``, ...) and returns a
lazy DataFrame. Nothing runs until the caller acts on the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracefold.operators import (
    anomalies,
    decoding,
    detection,
    features,
    flows,
    graph,
    ledger,
    models,
    networks,
    profile,
    relevance,
    reports,
    shifts,
)
from tracefold.sources import landing
from tracefold.sources.tables import packets, read_table, scan_day_range as _scan_day_range


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


# ---- per-trace features
def trace_features(spark: SparkSession, folder: str) -> DataFrame:
    """One row per trace: trace_id, trace_day and the 117 traffic features."""
    return features.trace_features(packets(spark, folder))


def trace_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes (frame_len tokens) and packets (numeric whole frame_len cells) per trace."""
    return features.trace_volume(packets(spark, folder))


def protocol_mix(spark: SparkSession, folder: str) -> DataFrame:
    """ICMP, TCP, UDP and GRE protocol tokens per trace and their shares of its packets."""
    return features.protocol_mix(packets(spark, folder))


def ip_version_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Shares of IPv4 and IPv6 version tokens per trace, empty tokens counted."""
    return features.ip_version_shares(packets(spark, folder))


def tcp_flag_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each TCP flag bit over the trace's TCP protocol tokens."""
    return features.tcp_flag_shares(packets(spark, folder))


def distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct protocols, ports, flag words and raw addresses per trace."""
    return features.distinct_counts(packets(spark, folder))


def most_used_ports(spark: SparkSession, folder: str) -> DataFrame:
    """Most frequent value of each port field per trace and its share."""
    return features.most_used_ports(packets(spark, folder))


def most_used_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Most frequent source and destination address per trace and its share."""
    return features.most_used_addresses(packets(spark, folder))


# ---- distributions
def token_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency of each decoded value per trace and profiled field."""
    return profile.token_value_counts(packets(spark, folder))


def field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Seven-statistic profile per trace and profiled field."""
    return profile.field_profile(packets(spark, folder))


def field_moments(spark: SparkSession, folder: str) -> DataFrame:
    """Min, max, mean, population variance and deviation per trace and field."""
    return profile.field_moments(packets(spark, folder))


def field_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Thirteen nearest-rank percentiles per trace and field, one row each."""
    return profile.field_percentiles(packets(spark, folder))


def field_entropy(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct values and normalized entropy per trace and field."""
    return profile.field_entropy(packets(spark, folder))


# ---- tokens and decoding
def explode_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """One row per token of the 22 analysed fields, with its position in the cell."""
    return decoding.explode_tokens(packets(spark, folder))


def decode_tcp_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Every tcp_flags spelling with its flag word, uses and traces."""
    return decoding.decode_tcp_flags(packets(spark, folder))


def encode_ipv4(spark: SparkSession, folder: str) -> DataFrame:
    """Every address token with its 32-bit value and uses."""
    return decoding.encode_ipv4(packets(spark, folder))


def field_quality(spark: SparkSession, folder: str) -> DataFrame:
    """NULL, empty, multi-valued cells, tokens and undecodable tokens per trace and field."""
    return decoding.field_quality(packets(spark, folder))


# ---- reports
def loaded_traces(spark: SparkSession, folder: str) -> DataFrame:
    """Stored traces with their day and row count."""
    return reports.loaded_traces(packets(spark, folder))


def scan_day_range(spark: SparkSession, folder: str, first_day: str = "20190311",
                   last_day: str = "20190317") -> DataFrame:
    """Stored rows of an inclusive day range."""
    return _scan_day_range(packets(spark, folder), first_day, last_day)


def daily_traffic_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: traces, frames, packets, bytes and protocol tokens."""
    return reports.daily_traffic_summary(packets(spark, folder))


def top_source_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """The ten busiest source addresses of each day."""
    return reports.top_source_addresses(packets(spark, folder))


def top_tcp_services(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty most used TCP destination ports with share and spread."""
    return reports.top_tcp_services(packets(spark, folder))


def protocol_names_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Protocol token counts per day, named from the protocol code table."""
    return reports.protocol_names_mix(packets(spark, folder), _t(spark, folder, "protocol_codes"))


def per_minute_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Frames, bytes and connection attempts per trace and minute."""
    return reports.per_minute_traffic(packets(spark, folder))


def trace_time_quality(spark: SparkSession, folder: str) -> DataFrame:
    """First and last frame time, frames outside the capture window, unreadable times."""
    return reports.trace_time_quality(packets(spark, folder))


def trace_time_quality_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per capture day: traces, frames, frames outside the 15-minute window, unreadable times."""
    return reports.trace_time_quality_by_day(packets(spark, folder))


def flow_records(spark: SparkSession, folder: str, idle_seconds: int = 60) -> DataFrame:
    """One-way TCP and UDP flows with their times, frames, bytes and flags."""
    return flows.flow_records(packets(spark, folder), idle_seconds)


def service_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses and ports that accept TCP connections, for how many clients and since when."""
    return flows.service_inventory(packets(spark, folder))


def host_degree_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Change in each address's distinct peers from one capture day to the next."""
    return flows.host_degree_changes(packets(spark, folder))


def duplicate_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Exactly repeated frames per trace."""
    return reports.duplicate_frames(packets(spark, folder))


def traffic_matrix_prefix16(spark: SparkSession, folder: str) -> DataFrame:
    """Frames and bytes between /16 prefixes per day."""
    return reports.traffic_matrix_prefix16(packets(spark, folder))


def address_persistence(spark: SparkSession, folder: str, min_traces: int = 5) -> DataFrame:
    """Addresses seen in at least ``min_traces`` traces, with their span."""
    return reports.address_persistence(packets(spark, folder), min_traces)


def new_sources_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct, first-seen and cumulative source addresses per day."""
    return reports.new_sources_per_day(packets(spark, folder))


def interval_feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Per trace and minute: volume and address and port entropies."""
    return reports.interval_feature_matrix(packets(spark, folder))


# ---- detection
def port_scan_sources(spark: SparkSession, folder: str, min_ports: int = 50) -> DataFrame:
    """Sources sending SYNs to more than ``min_ports`` distinct ports in a trace."""
    return detection.port_scan_sources(packets(spark, folder), min_ports)


def syn_flood_targets(spark: SparkSession, folder: str, min_syns: int = 100) -> DataFrame:
    """Destinations with at least ``min_syns`` SYNs and few answers in a trace."""
    return detection.syn_flood_targets(packets(spark, folder), min_syns)


def icmp_sweep_sources(spark: SparkSession, folder: str, min_targets: int = 50) -> DataFrame:
    """Sources sending ICMP to more than ``min_targets`` destinations in a trace."""
    return detection.icmp_sweep_sources(packets(spark, folder), min_targets)


def dns_flood_targets(spark: SparkSession, folder: str, min_queries: int = 100) -> DataFrame:
    """Destinations with at least ``min_queries`` UDP frames to port 53 in a trace."""
    return detection.dns_flood_targets(packets(spark, folder), min_queries)


def feature_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Traces whose volume, packets or shares lie over three deviations from the mean."""
    return detection.feature_outliers(packets(spark, folder))


# ---- anomaly labels
def dedupe_anomaly_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Anomaly reports merged across ids, with copies and time-span validity."""
    return anomalies.dedupe_anomaly_labels(_t(spark, folder, "anomaly_labels"))


def anomaly_label_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per labelled trace: distinct anomalies per label class and taxonomies."""
    return anomalies.anomaly_label_summary(_t(spark, folder, "anomaly_labels"), packets(spark, folder))


def anomalous_traffic_share(spark: SparkSession, folder: str) -> DataFrame:
    """Frames and bytes of each trace by the strongest anomaly label that describes them."""
    return anomalies.anomalous_traffic_share(_t(spark, folder, "anomaly_labels"), packets(spark, folder))


def anomaly_packet_match(spark: SparkSession, folder: str) -> DataFrame:
    """Frames and bytes each labelled anomaly of a stored trace describes."""
    return anomalies.anomaly_packet_match(_t(spark, folder, "anomaly_labels"), packets(spark, folder))


# ---- run ledger
def ledger_latest_status(spark: SparkSession, folder: str) -> DataFrame:
    """Current status, attempts and failures per trace and stage."""
    return ledger.ledger_latest_status(_t(spark, folder, "run_ledger"))


def failure_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Failed runs by stage and error class, with traces still failing."""
    return ledger.failure_causes(_t(spark, folder, "run_ledger"))


def pending_feature_traces(spark: SparkSession, folder: str) -> DataFrame:
    """Stored traces without a successful feature run, in backfill order."""
    return ledger.pending_feature_traces(packets(spark, folder), _t(spark, folder, "run_ledger"))


# ---- landing folder
def trace_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The landing listing with trace keys and file kind."""
    return landing.trace_manifest(_t(spark, folder, "capture_files"))


def read_traces(spark: SparkSession, folder: str) -> DataFrame:
    """Landed lines parsed into the 23 export cells."""
    return landing.read_traces(_t(spark, folder, "capture_lines"))


def pending_traces(spark: SparkSession, folder: str) -> DataFrame:
    """Landed captures not yet in the packet store."""
    return landing.pending_traces(_t(spark, folder, "capture_files"), packets(spark, folder))


def reexport_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Re-exported captures compared with their stored rows as multisets."""
    return landing.reexport_diff(_t(spark, folder, "capture_files"), _t(spark, folder, "capture_lines"),
                                 packets(spark, folder))


# ---- graphs
def host_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected components of the source-destination host graph."""
    return graph.host_components(packets(spark, folder))


def host_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted PageRank of hosts over the frame graph."""
    return graph.host_rank(packets(spark, folder))


# ---- models
def trace_anomaly_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Attack likelihood per trace, trained on traces of earlier days."""
    return models.trace_anomaly_classifier(packets(spark, folder), _t(spark, folder, "anomaly_labels"))


def trace_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """K-means traffic regime of each trace's normalized feature row."""
    return models.trace_clusters(packets(spark, folder))


def feature_outlier_model(spark: SparkSession, folder: str) -> DataFrame:
    """Robust z-score outlier score of each trace's feature row."""
    return models.feature_outlier_model(packets(spark, folder))


def anomaly_taxonomy_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Taxonomy of each labelled anomaly predicted from its matched frames."""
    return models.anomaly_taxonomy_classifier(_t(spark, folder, "anomaly_labels"), packets(spark, folder))


# ---- hosts and networks
def heavy_source_networks(spark: SparkSession, folder: str) -> DataFrame:
    """Networks and hosts that send a hundredth of a day's traffic beyond what their own heavy parts send."""
    return networks.heavy_source_networks(packets(spark, folder))


def beacon_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Host pairs and services by how regularly their connections start."""
    return flows.beacon_pairs(packets(spark, folder))


def host_triangles(spark: SparkSession, folder: str) -> DataFrame:
    """Per host, how many of its peers also talk to each other."""
    return graph.host_triangles(packets(spark, folder))


def traffic_level_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches of steady traffic within each capture."""
    return shifts.traffic_level_shifts(packets(spark, folder))


def feature_relevance(spark: SparkSession, folder: str) -> DataFrame:
    """How well each traffic feature alone tells attacked traces from quiet ones, on earlier and on held-out days."""
    return relevance.feature_relevance(packets(spark, folder), _t(spark, folder, "anomaly_labels"))


def anomaly_taxonomy_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Taxonomies predicted from matched frames beside the reported ones, held-out days marked."""
    return models.anomaly_taxonomy_quality(_t(spark, folder, "anomaly_labels"), packets(spark, folder))
