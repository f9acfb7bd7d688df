-- Pages that are linked to but link nowhere.
SELECT DISTINCT dst AS id FROM link_edges WHERE dst NOT IN (SELECT src FROM link_edges)
