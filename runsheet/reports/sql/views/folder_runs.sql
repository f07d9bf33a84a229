-- The runs directly in each folder, with their strings, numbers and booleans as `scalars`.
SELECT file_id, experiment_id, source, folder,
       map_from_entries([pair FOR pair IN map_entries(texts)
                         IF types[pair.key] NOT IN ('NULL', 'ARRAY', 'OBJECT')]) AS scalars
FROM parsed_files
WHERE is_json AND is_top_level AND readable
