SELECT response_id, item_pos, subject AS playlist_id, video_id FROM page_items
