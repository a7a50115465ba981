select load_id, source_table, status, rows_loaded, rows_failed, started_at, finished_at,
       epoch_us(finished_at) / 1e6 - epoch_us(started_at) / 1e6 as elapsed_seconds,
       finished_at is null as is_open
from load_audit order by started_at desc
