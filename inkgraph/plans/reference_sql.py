"""DuckDB SQL that states the expected result of a query.

Each file in ``sql/`` computes one result over views named after the tables
(``corpus_lines``, ``road_edges``, ...). The graph files unroll the rounds as
recursive CTEs with a fixed round count past convergence on small tables, so
they serve as independent checks on small data, not as production jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Query name -> file holding the SQL for its expected result.
QUERY_SQL = {
    "word_length_job": "token_length_histogram",
    "streaming_word_lengths": "token_length_histogram",
    "word_length_alpha_counts": "letter_word_length_histogram",
    "initial_ngram_counts_n1": "initial_counts",
    "initial_ngram_count_job": "initial_bigram_counts",
    "streaming_initial_ngram_counts": "initial_bigram_counts",
    "initial_ngram_counts_n3": "initial_trigram_counts",
    "initial_ngram_shares": "initial_bigram_shares",
    "initial_ngram_frequency_job": "initial_bigram_frequencies",
    "initial_ngram_frequencies_n3": "initial_trigram_frequencies",
    "top_continuations": "top_continuations",
    "document_keywords": "telling_words",
    "acronym_glossary": "acronym_phrases",
    "initial_ngram_document_frequency": "initial_bigram_document_frequency",
    "initial_ngrams": "initial_trigram_occurrences",
    "whitespace_tokens": "whitespace_token_listing",
    "word_initials": "letter_word_listing",
    "word_length_by_collection": "token_length_by_collection",
    "ngram_counts_by_collection": "initial_bigram_counts_by_collection",
    "corpus_documents": "assembled_documents",
    "corpus_line_load": "current_lines",
    "document_token_stats": "document_size_profile",
    "duplicate_line_report": "line_redelivery_report",
    "road_shortest_paths": "road_weighted_paths",
    "shortest_path_resume": "road_weighted_paths",
    "path_result_lines": "road_path_lines",
    "road_capped_paths": "road_paths_within_five",
    "road_hop_distances": "road_hop_levels",
    "hop_level_counts": "road_level_sizes",
    "unreached_vertices": "road_unreached",
    "reverse_reachability": "road_reverse_reach",
    "shortest_path_progress": "road_round_progress",
    "landmark_distances": "road_landmark_distances",
    "weak_components": "road_components",
    "edge_quality_report": "road_edge_quality",
    "weighted_edge_scan": "weighted_edge_lines",
    "edge_scan": "plain_edge_lines",
    "edge_file_quarantine": "rejected_edge_lines",
    "shortest_path_job": "edge_line_paths",
    "hop_distance_job": "edge_line_hops",
    "capped_shortest_path_job": "edge_line_paths_within_three",
    "pagerank_job": "edge_line_ranks",
    "link_pagerank": "link_ranks",
    "pagerank_resume": "link_ranks",
    "link_pagerank_top_pages": "link_top_ranks",
    "personalized_pagerank": "hub_personalized_ranks",
    "pagerank_dangling_mass": "dangling_rank_mass",
    "pagerank_after_updates": "updated_link_ranks",
    "link_event_merge": "current_links",
    "rank_contributions": "first_update_contributions",
    "rank_inflow": "first_update_inflow",
    "degree_table": "link_degrees",
    "degree_histogram": "in_degree_histogram",
    "vertex_count": "link_graph_size",
    "dangling_vertices": "dangling_pages",
    "hourly_link_adds": "hourly_link_changes",
    "late_link_event_report": "daily_late_events",
}


def sql_text(name: str) -> str:
    """The SQL in ``sql/<name>.sql``."""
    return (SQL_DIR / f"{name}.sql").read_text()


def oracle_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL of its expected result."""
    return {q: sql_text(f) for q, f in QUERY_SQL.items()}
