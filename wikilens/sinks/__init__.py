"""Writers: tab-separated reports, replaced tables and keyed upsert logs."""
