WITH appended AS ($admitted_rows)
$enriched_appends
