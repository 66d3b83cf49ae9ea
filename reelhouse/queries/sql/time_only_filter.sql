SELECT row_id, video_id, duration FROM staged
