SELECT row_id, video_id, duration, hours, minutes, seconds FROM staged
