SELECT row_id, video_id, duration, total_seconds FROM staged
