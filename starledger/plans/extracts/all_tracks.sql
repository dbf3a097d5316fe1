SELECT track_key, genre_name, artist_name FROM dim_track
