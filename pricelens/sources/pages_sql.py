"""Reference SQL (DuckDB dialect) for the page-store queries, used to test them.

The crawl page table is registered as the view ``crawl_pages``.
"""

LATEST_USABLE_PAGES_SQL = """
SELECT run_date, kind, lookup_key, page_id, url, fetched_at, html FROM (
  SELECT *, row_number() OVER (PARTITION BY run_date, kind, url
                               ORDER BY fetched_at DESC, page_id DESC) AS rn
  FROM crawl_pages WHERE status = 200 AND html IS NOT NULL
) WHERE rn = 1
"""

REFETCH_QUEUE_SQL = """
WITH f AS (
  SELECT *, row_number() OVER (PARTITION BY run_date, kind, url
                               ORDER BY fetched_at DESC, page_id DESC) AS rn,
         count(*) OVER (PARTITION BY run_date, kind, url) AS attempts,
         max(CASE WHEN status = 200 AND html IS NOT NULL THEN 1 ELSE 0 END)
           OVER (PARTITION BY run_date, kind, url) AS any_usable
  FROM crawl_pages
)
SELECT run_date, kind, lookup_key, url, attempts, status AS last_status,
       fetched_at AS last_fetched_at
FROM f WHERE rn = 1 AND any_usable = 0
"""

FETCH_VALIDATION_SQL = """
WITH c AS (
  SELECT page_id, run_date, kind, url, lookup_key, status, fetched_at,
         CASE WHEN status <> 200 THEN 'status'
              WHEN html IS NULL OR length(html) = 0 THEN 'empty_html'
              WHEN kind NOT IN ('listing', 'offers', 'own_link', 'own_search', 'own_sku',
                                'sku_search') THEN 'kind'
              WHEN lookup_key = '' THEN 'key' END AS reason
  FROM crawl_pages
), v AS (
  SELECT page_id, row_number() OVER (PARTITION BY run_date, kind, url
                                     ORDER BY fetched_at DESC, page_id DESC) AS rn
  FROM c WHERE reason IS NULL
)
SELECT c.page_id, run_date, kind, url, lookup_key, status, reason IS NULL AS valid, reason,
       coalesce(v.rn = 1, false) AS chosen,
       epoch(fetched_at) >= epoch(CAST(run_date AS TIMESTAMP)) + 7 * 86400 AS late
FROM c LEFT JOIN v USING (page_id)
"""
