-- Dates written after the labels in glossary descriptions.
SELECT id AS cmid,
       CASE WHEN strpos(intro, 'Fecha de apertura:') > 0
            THEN regexp_replace(regexp_extract(intro, 'Fecha de apertura:(?:\s|<[^>]*>)*([^<]*)', 1, 's'),
                                '^\s+|\s+$', '', 'g')
            ELSE intro END AS apertura,
       CASE WHEN strpos(intro, 'Fecha de cierre:') > 0
            THEN regexp_replace(regexp_extract(intro, 'Fecha de cierre:(?:\s|<[^>]*>)*([^<]*)', 1, 's'),
                                '^\s+|\s+$', '', 'g')
            ELSE intro END AS cierre
FROM course_module
WHERE module = 'glossary'
