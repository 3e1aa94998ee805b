-- uses: accepted_saves
SELECT save_id, unnest(periods, recursive := true) FROM accepted_saves
