-- uses: build_sessions
SELECT * FROM build_sessions
