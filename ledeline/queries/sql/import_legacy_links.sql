SELECT * FROM judged_legacy_links
