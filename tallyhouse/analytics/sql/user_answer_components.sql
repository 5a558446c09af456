-- Each linked user's connected group, found by passing the smallest id along the links until nothing changes.
-- uses: help_links
WITH RECURSIVE links AS (
    SELECT asker AS here, answerer AS there FROM help_links UNION SELECT answerer, asker FROM help_links
), labels(user_id, component_id) USING KEY (user_id) AS (
    SELECT DISTINCT here, here FROM links
    UNION ALL
    SELECT there, min(changed.component_id)
    FROM labels AS changed
    JOIN links ON here = changed.user_id
    JOIN recurring.labels AS known ON known.user_id = there AND known.component_id > changed.component_id
    GROUP BY there
)
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size FROM labels
