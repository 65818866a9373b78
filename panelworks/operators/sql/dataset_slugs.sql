WITH s AS (SELECT name, regexp_replace(regexp_replace(lower(name), '[^\pL\pN]', '_', 'g'), '^_+|_+$', '', 'g') AS slug
           FROM dataset_registry)
SELECT name, slug, 'ext_' || slug || '__' AS prefix, count(*) OVER (PARTITION BY slug) > 1 AS collides FROM s
