SELECT row_number() OVER ranking AS place, country, sites, confirmed,
       sum(confirmed) OVER ranking / nullif(sum(confirmed) OVER (), 0) AS running_share
FROM reported_totals
WINDOW ranking AS (ORDER BY confirmed DESC, country)
