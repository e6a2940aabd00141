SELECT url, hed, appearances FROM counted_links
