SELECT response_id, item_pos, video_id, viewCount, likeCount, commentCount
FROM video_items WHERE complete AND (viewCount IS NULL OR likeCount IS NULL OR commentCount IS NULL)
