SELECT category, language, definition, count(*) AS n_videos, count(DISTINCT channel_id) AS n_channels,
  coalesce(sum(views), 0)::BIGINT AS total_views, count(*) FILTER (caption = 'true') / count(*) AS caption_share
FROM (
  SELECT coalesce(item->>'$.snippet.categoryId', 'unknown') AS category,
    coalesce(item->>'$.snippet.defaultAudioLanguage', 'unknown') AS language,
    coalesce(item->>'$.contentDetails.definition', 'unknown') AS definition,
    item->>'$.snippet.channelId' AS channel_id, item->>'$.contentDetails.caption' AS caption, views
  FROM latest_items)
GROUP BY CUBE (category, language, definition)
HAVING count(*) > 0
