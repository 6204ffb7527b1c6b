WITH active AS (FROM ($scan_json_records) WHERE planned_end >= DATE '2025-07-01') FROM ($interactive_summary)
