"""Expected output schema of each query: column names and types, in order."""

QUERY_SCHEMAS = {
    "find_one_overlapping": "doc_id bigint, position int",
    "find_all_motifs": "doc_id bigint, position int, pattern string, match_no bigint",
    "find_matches_in_sql": (
        "doc_id bigint, origin string, position int, pattern string, motif_id bigint"
    ),
    "find_matches_by_table_function": "doc_id bigint, position int, pattern string",
    "own_list_totals_in_sql": (
        "set_id bigint, origin string, pattern string, n_matches bigint, n_texts bigint"
    ),
    "find_fragments_in_documents": "doc_id bigint, position int, pattern string",
    "passages_in_documents": "doc_id bigint, item_id bigint, position int",
    "find_probes_by_rarest_anchors": "doc_id bigint, position int, pattern string",
    "find_in_chunks": "stream_id bigint, position bigint, pattern string, end_seq bigint",
    "matches_across_turns": (
        "conv_id bigint, position bigint, pattern string, crosses_turns boolean"
    ),
    "longest_match_per_end": "doc_id bigint, end_position int, position int, pattern string",
    "leftmost_longest_matches": "doc_id bigint, position int, pattern string",
    "whole_word_matches": "doc_id bigint, position int, pattern string",
    "match_snippets": "doc_id bigint, position int, pattern string, snippet string",
    "match_line_and_column": (
        "file_id bigint, position int, pattern string, line_no int, column_no int"
    ),
    "find_on_both_strands": "doc_id bigint, position int, pattern string, strand string",
    "covered_spans": (
        "stream_id bigint, start_position bigint, end_position bigint, n_matches bigint"
    ),
    "highlight_matches": "doc_id bigint, marked string, n_covered int",
    "tandem_runs": "stream_id bigint, position bigint, pattern string, n_copies bigint",
    "shortest_span_with_all_patterns": (
        "doc_id bigint, n_patterns bigint, start_position int, n_chars int"
    ),
    "match_totals_rollup": (
        "level string, kind string, origin string, n_texts bigint, n_texts_matched bigint, "
        "n_matches bigint"
    ),
    "matches_per_pattern": "pattern string, n_matches bigint, n_texts bigint",
    "count_all_registered_patterns": "pattern string, n_matches bigint, n_texts bigint",
    "matches_per_text": "doc_id bigint, n_matches bigint, n_patterns bigint, top_pattern string",
    "texts_with_match": "doc_id bigint, set_id bigint",
    "texts_without_match": "doc_id bigint, n_chars int",
    "first_last_occurrence": (
        "doc_id bigint, pattern string, first_position int, last_position int, n_matches bigint"
    ),
    "top_texts_per_pattern": "pattern string, rank int, doc_id bigint, n_matches bigint",
    "pattern_cooccurrence": "pattern_a string, pattern_b string, n_both bigint, jaccard double",
    "nearby_match_pairs": (
        "first_pattern string, second_pattern string, n_pairs bigint, n_texts bigint, min_gap int"
    ),
    "pattern_set_hit_rates": (
        "set_id bigint, n_patterns bigint, n_unused bigint, n_texts bigint, "
        "n_texts_matched bigint, hit_rate double"
    ),
    "transition_usage": (
        "set_id bigint, state string, symbol string, to_state string, kind string, "
        "n_steps bigint, n_texts bigint"
    ),
    "markup_counts_in_pages": (
        "page_id bigint, pattern string, n_matches bigint, first_position int"
    ),
    "match_density_windows": (
        "stream_id bigint, window_start bigint, n_chars int, n_matches bigint, n_patterns bigint"
    ),
    "approx_origins_per_pattern": "pattern string, n_days bigint, n_origins bigint",
    "approx_frequent_patterns": "pattern string, n_matches bigint",
    "approx_match_gap_quantiles": (
        "pattern string, n_gaps bigint, p50 bigint, p90 bigint, p99 bigint"
    ),
    "estimate_matches_from_sample": (
        "doc_id bigint, kind string, n_matches bigint, kind_estimate bigint"
    ),
    "prefilter_candidate_texts": "doc_id bigint",
    "motif_enrichment": "pattern string, observed bigint, expected double, enrichment double",
    "classify_texts_by_matches": "doc_id bigint, predicted string, confidence double",
    "cluster_texts_by_matches": "doc_id bigint, cluster int, distance double",
    "validate_patterns": (
        "pattern_id bigint, set_id bigint, status string, kept_id bigint, n_chars int"
    ),
    "set_alphabets": "set_id bigint, symbol string, is_explicit boolean, n_uses bigint",
    "text_alphabet_violations": (
        "doc_id bigint, symbol string, first_position int, n_occurrences bigint"
    ),
    "pattern_alphabet_violations": "pattern_id bigint, set_id bigint, position int, symbol string",
    "dictionary_states": (
        "set_id bigint, state string, depth int, accepting boolean, n_patterns bigint, "
        "n_children bigint"
    ),
    "dictionary_edges_by_depth": (
        "set_id bigint, edge_no bigint, depth int, from_state string, symbol string, "
        "to_state string"
    ),
    "dictionary_fail_links": "set_id bigint, state string, fail_state string",
    "dictionary_outputs": (
        "set_id bigint, state string, pattern string, n_chars int, inherited boolean"
    ),
    "dictionary_transitions": (
        "set_id bigint, state string, symbol string, to_state string, kind string"
    ),
    "patterns_within_patterns": (
        "set_id bigint, outer_pattern string, inner_pattern string, n_occurrences bigint, "
        "first_position int"
    ),
    "build_dictionaries": (
        "set_id bigint, status string, warned boolean, n_patterns bigint, n_symbols bigint, "
        "n_states bigint, n_transitions bigint"
    ),
    "build_single_pattern_automata": (
        "set_id bigint, pattern string, n_ignored bigint, fail_functions array<int>"
    ),
    "build_multi_pattern_automata": (
        "set_id bigint, state bigint, pattern string, fail_state bigint, "
        "transitions array<struct<symbol:string,to_state:bigint,kind:string>>"
    ),
    "build_long_pattern_automata": (
        "stream_id bigint, state bigint, symbol string, fail_state bigint, accepting boolean"
    ),
    "build_numbered_dictionaries": (
        "set_id bigint, state_id bigint, parent_id bigint, symbol string, pattern string, "
        "fail_id bigint, output_id bigint, n_transitions bigint"
    ),
    "passage_automaton_states": (
        "state_id bigint, parent_id bigint, symbol string, fail_id bigint, accepting boolean"
    ),
    "export_automata_json": (
        "set_id bigint, state_id bigint, parent_id bigint, symbol string, fail_id bigint, "
        "accepting boolean"
    ),
    "extend_numbered_dictionaries": (
        "set_id bigint, state_id bigint, old_fail bigint, new_fail bigint, old_accepting boolean, "
        "new_accepting boolean"
    ),
    "extend_saved_dictionaries": (
        "set_id bigint, state string, old_fail string, new_fail string, old_accepting boolean, "
        "new_accepting boolean"
    ),
    "lookup_edits_in_catalog": (
        "edit_id bigint, set_id bigint, state string, symbol string, accepting boolean, "
        "to_state string, kind string"
    ),
    "saved_automaton_edges": (
        "automaton_id bigint, state int, symbol string, to_state int, kind string, "
        "to_accepting boolean"
    ),
    "check_saved_automata": "automaton_id bigint, problem string, n_cases bigint",
    "lookup_transitions": (
        "call_id bigint, status string, next_state int, kind string, accepting boolean"
    ),
    "add_transitions_checked": "call_id bigint, result string, stored_kind string",
    "update_accepting_states": (
        "automaton_id bigint, state int, was_accepting boolean, accepting boolean, "
        "last_call_id bigint"
    ),
    "rewrite_edited_automata": (
        "automaton_id bigint, readable boolean, algorithm string, guessed boolean, "
        "n_states bigint, n_symbols bigint, n_transitions bigint, n_accepting bigint"
    ),
    "search_with_edited_automata": (
        "request_id bigint, position int, pattern string, state int, was_accepting boolean"
    ),
    "scan_with_saved_transitions": (
        "request_id bigint, stopped_at int, final_state int, accept_ends array<int>"
    ),
    "automaton_breadth_first_edges": (
        "automaton_id bigint, edge_no bigint, depth int, from_state int, symbol string, "
        "to_state int"
    ),
    "panel_edges_by_level": (
        "edge_no bigint, depth int, from_state bigint, symbol string, to_state bigint"
    ),
    "import_automata_by_ranges": (
        "automaton_id bigint, state bigint, symbol string, to_state bigint, kind string"
    ),
    "search_with_one_large_automaton": "state bigint, depth int, pattern string, n_matches bigint",
    "automaton_useless_states": (
        "automaton_id bigint, state int, reachable boolean, productive boolean"
    ),
    "recover_saved_patterns": (
        "automaton_id bigint, state int, pattern string, label_agrees boolean"
    ),
    "audit_saved_fail_links": (
        "automaton_id bigint, state int, word string, stored_fail int, right_fail int"
    ),
    "validate_search_requests": (
        "request_id bigint, error string, pattern_source string, text_source string, "
        "algorithm string, output_format string"
    ),
    "search_literal_requests": (
        "request_id bigint, status string, matches array<struct<position:int,pattern:string>>"
    ),
    "run_search_requests": "request_id bigint, status string, report string, n_matches bigint",
    "search_and_save_dictionaries": "doc_id bigint, set_id bigint, position int, pattern string",
    "search_single_pattern_strict": (
        "doc_id bigint, status string, bad_position int, bad_symbol string, positions array<int>"
    ),
    "search_compact_dictionary": "doc_id bigint, position int, pattern string",
    "search_with_built_dictionaries": (
        "doc_id bigint, status string, bad_position int, "
        "matches array<struct<position:int,pattern:string>>"
    ),
    "search_index_of_current_files": (
        "file_path string, file_id bigint, position int, pattern string"
    ),
    "search_indexed_texts": "list_name string, doc_id bigint, position int, pattern string",
    "export_matches_in_formats": (
        "format string, pattern string, n_matches bigint, n_texts bigint, position_sum bigint"
    ),
    "merge_pattern_edits": (
        "set_id bigint, pattern string, active boolean, last_edit_id bigint, is_new boolean"
    ),
    "refresh_matches_after_edits": "doc_id bigint, position int, pattern string, change string",
    "refresh_matches_for_changed_files": (
        "file_path string, file_id bigint, position int, pattern string"
    ),
    "resume_interrupted_search": (
        "day date, n_texts bigint, n_texts_matched bigint, n_matches bigint, position_sum bigint"
    ),
    "read_text_files": "file_id bigint, status string, n_bytes bigint, n_chars bigint, text string",
    "search_files_text_report": "file_id bigint, line_no bigint, line string",
    "search_wrapped_sequences": (
        "file_id bigint, record_no int, header string, position int, pattern string"
    ),
    "load_pattern_files": (
        "list_id bigint, pattern string, first_line int, n_lines bigint, n_chars int"
    ),
    "build_from_pattern_files": (
        "list_id bigint, status string, n_loaded bigint, n_patterns bigint, n_states bigint, "
        "n_transitions bigint, n_outputs bigint"
    ),
    "import_saved_automata": (
        "automaton_id bigint, readable boolean, algorithm string, guessed boolean, "
        "n_states bigint, n_symbols bigint, n_transitions bigint, n_accepting bigint"
    ),
    "precompute_saved_automata": "automaton_id bigint, state int, symbol string, to_state int",
    "search_one_large_file": "position bigint, pattern string, match_no bigint",
    "search_files_csv_report": "request_id bigint, row_no bigint, position int, pattern string",
    "search_with_saved_automata": (
        "request_id bigint, automaton_id bigint, position int, pattern string"
    ),
    "stream_text_matches": "doc_id bigint, position int, pattern string",
    "stream_search_with_changing_patterns": "doc_id bigint, position int, pattern string",
    "stream_matches_by_piece": "stream_id bigint, end_seq bigint, end_offset int, pattern string",
    "stream_closed_hour_totals": (
        "window_start timestamp_ntz, n_texts bigint, n_texts_matched bigint, n_matches bigint"
    ),
    "stream_alphabet_quarantine": "doc_id bigint, route string, bad_position int, n_matches bigint",
    "stream_file_drop_search": "file_id bigint, status string, n_chars bigint, n_matches bigint",
    "stream_hourly_match_counts": (
        "window_start timestamp_ntz, pattern string, n_matches bigint, n_texts bigint"
    ),
    "stream_running_pattern_totals": (
        "set_id bigint, pattern string, n_matches bigint, n_texts bigint, "
        "first_seen timestamp_ntz, last_seen timestamp_ntz"
    ),
    "stream_match_bursts": (
        "origin string, first_at timestamp_ntz, last_at timestamp_ntz, n_texts bigint, "
        "n_matches bigint"
    ),
    "stream_chunk_progress": (
        "stream_id bigint, next_seq bigint, n_chars_ready bigint, n_waiting bigint, "
        "waiting_since timestamp_ntz"
    ),
    "search_piped_text_stream": "stream_id bigint, position bigint, pattern string",
}
