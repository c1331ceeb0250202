SELECT *, if(confirmed > 0, deaths / confirmed, NULL) AS fatality_ratio FROM standing_totals
