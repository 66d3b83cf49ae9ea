SELECT row_id, video_id, duration, regexp_extract(duration, '([0-9]+)H', 1) AS hours,
  regexp_extract(duration, '([0-9]+)M', 1) AS minutes, regexp_extract(duration, '([0-9]+)S', 1) AS seconds
FROM staged
