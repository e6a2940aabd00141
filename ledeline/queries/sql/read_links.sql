SELECT * EXCLUDE (reject_reason) FROM judged_legacy_links
