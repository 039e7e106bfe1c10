SELECT CAST((SELECT count(*) FROM movement) - (SELECT count(*) FROM (SELECT DISTINCT * FROM movement)) AS BIGINT)
           AS duplicates,
       CAST((SELECT count(*) FROM movement)
            - (SELECT count(*) FROM (SELECT DISTINCT store, upc, week FROM movement)) AS BIGINT) AS key_repeats
