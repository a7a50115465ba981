select panel_id, count(*) as n_variants from panel_variants group by panel_id having count(*) <> 16
