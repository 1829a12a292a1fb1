-- uses: downsample_requests
SELECT * FROM downsample_requests
