from scanprep.cli import main

main()
