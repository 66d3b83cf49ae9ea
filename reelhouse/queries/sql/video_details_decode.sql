SELECT video_id, response_id, item->>'$.snippet.channelId' AS channel_id,
  item->>'$.snippet.channelTitle' AS channel_title, item->>'$.snippet.categoryId' AS category_id,
  item->>'$.snippet.description' AS description, from_json(item->'$.snippet.tags', '["VARCHAR"]') AS tags,
  coalesce(item->>'$.snippet.defaultLanguage', item->>'$.snippet.defaultAudioLanguage') AS language,
  item->>'$.contentDetails.definition' AS definition, (item->>'$.contentDetails.licensedContent')::BOOLEAN AS licensed,
  CASE item->>'$.contentDetails.caption' WHEN 'true' THEN true WHEN 'false' THEN false END AS has_caption,
  coalesce(len(json_keys(item, '$.contentDetails.contentRating')) > 0, false) AS is_rated, thumbnail_url
FROM latest_items
LEFT JOIN (
  SELECT video_id, thumbnails->name->>'url' AS thumbnail_url
  FROM (
    SELECT video_id, item->'$.snippet.thumbnails' AS thumbnails, unnest(json_keys(item, '$.snippet.thumbnails')) AS name
    FROM latest_items)
  WHERE (thumbnails->name->>'width') IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY (thumbnails->name->>'width')::BIGINT DESC, name) = 1
) USING (video_id)
