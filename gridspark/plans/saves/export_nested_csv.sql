SELECT row_id, to_json(tags)::VARCHAR AS tags, to_json(meta)::VARCHAR AS meta,
       base64(digest) AS digest
FROM frame_rows
